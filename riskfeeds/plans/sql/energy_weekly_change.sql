-- Change of each energy series from its previous reported period.
WITH e AS {{staged_energy}},
k AS (SELECT series_id, replace(period, '-', '') AS period_key, pipeline_date, metric_value FROM e),
r AS (SELECT series_id, period_key, arg_max(metric_value, (pipeline_date, metric_value)) AS metric_value
      FROM k GROUP BY 1, 2),
l AS (SELECT *, lag(period_key) OVER w AS prev_period_key, lag(metric_value) OVER w AS prev_value
      FROM r WINDOW w AS (PARTITION BY series_id ORDER BY period_key))
SELECT series_id, period_key, metric_value, prev_period_key, prev_value, metric_value - prev_value AS change FROM l

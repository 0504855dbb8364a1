-- The most recent observation of every price and energy series.
WITH rows AS (
  SELECT series_id, series_name, 'price' AS kind, price_category AS category,
         strftime(price_date, '%Y%m%d') AS as_of_key, price_value AS value FROM {{staged_prices}} p
  UNION ALL
  SELECT series_id, series_name, 'energy', metric_category, replace(period, '-', ''), metric_value FROM {{staged_energy}} e
), r AS (
  SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY as_of_key DESC, value DESC) AS rn FROM rows
)
SELECT series_id, series_name, kind, category, as_of_key, value FROM r WHERE rn = 1

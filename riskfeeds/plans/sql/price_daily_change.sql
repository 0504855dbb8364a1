-- Change of each price series from its previous observation.
WITH p AS {{staged_prices}},
r AS (SELECT series_id, price_date, max(price_value) AS price_value, max(series_name) AS series_name,
             max(price_category) AS price_category FROM p GROUP BY 1, 2),
l AS (SELECT *, lag(price_date) OVER w AS prev_date, lag(price_value) OVER w AS prev_value
      FROM r WINDOW w AS (PARTITION BY series_id ORDER BY price_date))
SELECT series_id, series_name, price_category, price_date, price_value, prev_date, prev_value,
       price_value - prev_value AS change,
       CASE WHEN prev_value <> 0 THEN 100 * (price_value - prev_value) / prev_value END AS pct_change
FROM l

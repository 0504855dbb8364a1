-- Trailing 30-day volatility of daily log returns per currency series.
WITH p AS {{staged_prices}},
r AS (SELECT series_id, price_date, max(price_value) AS price_value FROM p WHERE price_category = 'CURRENCY' GROUP BY 1, 2),
l AS (SELECT *, CASE WHEN lag(price_value) OVER w > 0 AND price_value > 0
                     THEN ln(price_value / lag(price_value) OVER w) END AS log_return
      FROM r WINDOW w AS (PARTITION BY series_id ORDER BY price_date))
SELECT a.series_id, a.price_date, a.price_value, a.log_return,
       (SELECT count(b.log_return) FROM l b WHERE b.series_id = a.series_id AND b.price_date BETWEEN a.price_date - 29 AND a.price_date) AS returns_30d,
       (SELECT stddev_pop(b.log_return) FROM l b WHERE b.series_id = a.series_id AND b.price_date BETWEEN a.price_date - 29 AND a.price_date) AS volatility_30d
FROM l a

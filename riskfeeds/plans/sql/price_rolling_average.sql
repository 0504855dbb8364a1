-- Trailing seven-calendar-day count and mean per price series.
WITH p AS {{staged_prices}},
r AS (SELECT series_id, price_date, max(price_value) AS price_value FROM p GROUP BY 1, 2)
SELECT a.series_id, a.price_date, a.price_value,
       (SELECT count(*) FROM r b WHERE b.series_id = a.series_id AND b.price_date BETWEEN a.price_date - 6 AND a.price_date) AS obs_7d,
       (SELECT avg(b.price_value) FROM r b WHERE b.series_id = a.series_id AND b.price_date BETWEEN a.price_date - 6 AND a.price_date) AS avg_7d
FROM r a

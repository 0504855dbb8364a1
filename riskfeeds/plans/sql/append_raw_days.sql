-- The price load's rows, appended twice.
SELECT * FROM {{raw_prices}} a UNION ALL SELECT * FROM {{raw_prices}} b

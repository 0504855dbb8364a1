-- Run-day commodity observations of catalogued series, with the catalogue's name.
SELECT r.pipeline_date, r.series_id, c.series_name, r.price_date, r.price_value, r.source
FROM {{run_day_prices}} r JOIN series_catalogue c ON c.series_id = r.series_id AND c.feed = 'fred'

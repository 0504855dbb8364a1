-- Exchange rates of catalogued currencies, NULL rates kept.
SELECT * FROM {{fx_rates}} f WHERE series_id IN (SELECT series_id FROM series_catalogue WHERE feed = 'fx')

-- Catalogued run-day commodity prices stacked with tracked exchange rates.
SELECT price_date, series_id, series_name, price_value, source, pipeline_date FROM {{raw_prices}} r

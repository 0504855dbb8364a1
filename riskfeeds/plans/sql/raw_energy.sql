-- Rows the energy load writes.
SELECT l.series_id, c.series_name, c.frequency, l.period, l.value,
       TIMESTAMP '2025-01-01 00:00:00' AS ingested_at, l.pipeline_date
FROM {{latest_energy_observation}} l JOIN series_catalogue c ON c.series_id = l.series_id AND c.feed = 'eia'

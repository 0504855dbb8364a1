-- Staged energy: newest non-NULL period per catalogued series and run day, classified.
WITH latest AS {{latest_energy_observation}}
SELECT l.series_id, c.series_name, c.frequency, l.period, l.value AS metric_value,
       CASE WHEN c.series_name LIKE '%stocks%' THEN 'INVENTORY' WHEN c.series_name LIKE '%production%' THEN 'PRODUCTION'
            WHEN c.series_name LIKE '%utilization%' THEN 'UTILIZATION' WHEN c.series_name LIKE '%imports%' THEN 'IMPORTS'
            ELSE 'OTHER' END AS metric_category,
       TIMESTAMP '2025-01-01 00:00:00' AS ingested_at, l.pipeline_date
FROM latest l JOIN series_catalogue c ON c.series_id = l.series_id AND c.feed = 'eia'
WHERE l.value IS NOT NULL

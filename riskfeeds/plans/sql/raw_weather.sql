-- Rows the weather load writes.
SELECT o.region_id, r.region_name, r.commodities_affected, r.latitude, r.longitude, o.observation_date,
       o.temp_max_c, o.temp_min_c, o.temp_mean_c, o.precipitation_mm, o.wind_max_kmh,
       TIMESTAMP '2025-01-01 00:00:00' AS ingested_at, o.pipeline_date
FROM {{weather_observations}} o JOIN region_catalogue r ON r.region_id = o.region_id
WHERE o.observation_date = o.pipeline_date

-- Run-day observations of catalogued regions; names and coordinates from the catalogue.
SELECT o.region_id, r.region_name, r.commodities_affected, r.latitude, r.longitude, o.observation_date,
       o.temp_max_c, o.temp_min_c, o.temp_mean_c, o.precipitation_mm, o.wind_max_kmh, o.pipeline_date
FROM {{weather_observations}} o JOIN region_catalogue r ON r.region_id = o.region_id
WHERE o.observation_date = o.pipeline_date

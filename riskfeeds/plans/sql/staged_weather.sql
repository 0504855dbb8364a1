-- Staged weather: run-day observations of catalogued regions, graded.
WITH obs AS {{weather_observations}},
raw AS (
  SELECT o.region_id, r.region_name, r.commodities_affected, r.latitude, r.longitude, o.observation_date,
         o.temp_max_c, o.temp_min_c, o.temp_mean_c, o.precipitation_mm, o.wind_max_kmh, o.pipeline_date
  FROM obs o JOIN region_catalogue r ON r.region_id = o.region_id
  WHERE o.observation_date = o.pipeline_date
)
SELECT region_id, region_name, commodities_affected, latitude, longitude, observation_date,
       temp_max_c, temp_min_c, temp_mean_c, temp_max_c - temp_min_c AS temp_range_c, precipitation_mm,
       CASE WHEN precipitation_mm = 0 THEN 'DRY' WHEN precipitation_mm < 5 THEN 'LIGHT'
            WHEN precipitation_mm < 20 THEN 'MODERATE' ELSE 'HEAVY' END AS precipitation_level,
       wind_max_kmh,
       CASE WHEN wind_max_kmh > 90 THEN 'EXTREME' WHEN wind_max_kmh > 60 THEN 'HIGH'
            WHEN wind_max_kmh > 30 THEN 'MODERATE' ELSE 'LOW' END AS wind_severity,
       TIMESTAMP '2025-01-01 00:00:00' AS ingested_at, pipeline_date
FROM raw WHERE observation_date IS NOT NULL

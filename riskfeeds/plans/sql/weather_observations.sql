-- One observation per position of daily.time; each metric the element at that position.
WITH good AS (
  SELECT * FROM payloads
  WHERE feed = 'weather' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), days AS (
  SELECT request_key, pipeline_date, body,
         unnest(json_extract_string(body, '$.daily.time[*]')) AS t,
         generate_subscripts(json_extract_string(body, '$.daily.time[*]'), 1) - 1 AS i
  FROM good
), typed AS (
  SELECT request_key, pipeline_date, t,
         json_extract_string(body, '$.daily.temperature_2m_max[' || i || ']') AS tmax,
         json_extract_string(body, '$.daily.temperature_2m_min[' || i || ']') AS tmin,
         json_extract_string(body, '$.daily.temperature_2m_mean[' || i || ']') AS tmean,
         json_extract_string(body, '$.daily.precipitation_sum[' || i || ']') AS rain,
         json_extract_string(body, '$.daily.windspeed_10m_max[' || i || ']') AS wind
  FROM days
)
SELECT request_key AS region_id, TRY_CAST(t AS DATE) AS observation_date,
       CASE WHEN isfinite(TRY_CAST(tmax AS DOUBLE)) THEN TRY_CAST(tmax AS DOUBLE) END AS temp_max_c,
       CASE WHEN isfinite(TRY_CAST(tmin AS DOUBLE)) THEN TRY_CAST(tmin AS DOUBLE) END AS temp_min_c,
       CASE WHEN isfinite(TRY_CAST(tmean AS DOUBLE)) THEN TRY_CAST(tmean AS DOUBLE) END AS temp_mean_c,
       CASE WHEN isfinite(TRY_CAST(rain AS DOUBLE)) THEN TRY_CAST(rain AS DOUBLE) END AS precipitation_mm,
       CASE WHEN isfinite(TRY_CAST(wind AS DOUBLE)) THEN TRY_CAST(wind AS DOUBLE) END AS wind_max_kmh,
       pipeline_date
FROM typed

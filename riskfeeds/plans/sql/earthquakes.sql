-- One disaster row per GeoJSON feature, with magnitude and time carried alongside.
WITH good AS (
  SELECT * FROM payloads
  WHERE feed = 'usgs' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), feats AS (
  SELECT pipeline_date, unnest(json_extract(body, '$.features[*]')) AS f FROM good
), typed AS (
  SELECT pipeline_date,
         json_extract_string(f, '$.properties.code') AS code,
         json_extract_string(f, '$.properties.alert') AS alert,
         json_extract_string(f, '$.properties.mag') AS mag,
         json_extract_string(f, '$.properties.title') AS title,
         json_extract_string(f, '$.properties.place') AS place,
         TRY_CAST(json_extract_string(f, '$.properties.time') AS DOUBLE) AS t,
         json_extract_string(f, '$.geometry.coordinates[0]') AS lon,
         json_extract_string(f, '$.geometry.coordinates[1]') AS lat
  FROM feats
), timed AS (
  SELECT *, CASE WHEN isfinite(t) AND t = floor(t) THEN CAST(t AS BIGINT) END AS ms FROM typed
)
SELECT coalesce('USGS_' || code, 'USGS_UNKNOWN') AS event_id, 'EARTHQUAKE' AS event_type,
       coalesce(upper(alert), 'GREEN') AS alert_level, coalesce(mag, '0') AS severity_value,
       coalesce(title, 'Unknown Earthquake') AS event_name,
       'Magnitude ' || coalesce(mag, '?') || ' earthquake' AS description,
       CASE WHEN ms IS NOT NULL AND ms <> 0 THEN
         strftime(make_timestamp(ms * 1000), '%Y-%m-%dT%H:%M:%S')
         || CASE WHEN ms % 1000 <> 0 THEN '.' || lpad(CAST((ms % 1000) * 1000 AS VARCHAR), 6, '0') ELSE '' END
       END AS pub_date,
       CASE WHEN isfinite(TRY_CAST(lat AS DOUBLE)) THEN TRY_CAST(lat AS DOUBLE) END AS latitude,
       CASE WHEN isfinite(TRY_CAST(lon AS DOUBLE)) THEN TRY_CAST(lon AS DOUBLE) END AS longitude,
       coalesce(place, 'UNKNOWN') AS country, 'USGS' AS source, pipeline_date,
       CASE WHEN isfinite(TRY_CAST(mag AS DOUBLE)) THEN TRY_CAST(mag AS DOUBLE) END AS magnitude,
       ms AS event_time_ms
FROM timed

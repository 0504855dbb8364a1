-- One row per usable entry of the indicator row list (element 1 of the envelope).
WITH good AS (
  SELECT * FROM payloads
  WHERE feed = 'worldbank' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(json_extract(body, '$[1]')) = 'ARRAY'
), rows AS (
  SELECT request_key, pipeline_date, unnest(json_extract(body, '$[1][*]')) AS e,
         generate_subscripts(json_extract(body, '$[1][*]'), 1) - 1 AS position
  FROM good
), typed AS (
  SELECT *, json_extract_string(e, '$.countryiso3code') AS code,
         TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) AS v,
         TRY_CAST(json_extract_string(e, '$.date') AS DOUBLE) AS y
  FROM rows
)
SELECT request_key AS indicator, code AS country_code,
       CASE WHEN isfinite(y) AND y = floor(y) THEN CAST(y AS INTEGER) END AS year,
       v AS value, CAST(position AS INTEGER) AS position, pipeline_date
FROM typed
WHERE code IS NOT NULL AND code <> '' AND isfinite(v)

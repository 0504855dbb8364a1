-- One row per element of good country metadata arrays, with defaults for missing fields.
WITH good AS (
  SELECT * FROM payloads
  WHERE feed = 'countries' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'ARRAY'
), rows AS (
  SELECT pipeline_date, unnest(json_extract(body, '$[*]')) AS c,
         generate_subscripts(json_extract(body, '$[*]'), 1) - 1 AS position
  FROM good
), typed AS (
  SELECT *, TRY_CAST(json_extract_string(c, '$.population') AS DOUBLE) AS pop,
         json_extract_string(c, '$.population') AS pop_text
  FROM rows
)
SELECT json_extract_string(c, '$.cca3') AS country_code,
       coalesce(json_extract_string(c, '$.name.common'), 'Unknown') AS country_name,
       CASE WHEN pop_text IS NULL THEN 0
            WHEN TRY_CAST(pop_text AS BIGINT) IS NOT NULL AND NOT contains(pop_text, '.') THEN TRY_CAST(pop_text AS BIGINT)
            WHEN isfinite(pop) AND pop = floor(pop) THEN CAST(pop AS BIGINT) END AS population,
       coalesce(json_extract_string(c, '$.region'), 'Unknown') AS region,
       coalesce(json_extract_string(c, '$.subregion'), 'Unknown') AS subregion,
       coalesce(array_to_string(json_extract_string(c, '$.borders[*]'), ','), '') AS borders,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(c, '$.latlng[0]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(c, '$.latlng[0]') AS DOUBLE) END AS latitude,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(c, '$.latlng[1]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(c, '$.latlng[1]') AS DOUBLE) END AS longitude,
       CAST(position AS INTEGER) AS position, pipeline_date
FROM typed

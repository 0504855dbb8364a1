-- Per tracked code and run day, the whole metadata record listed last.
WITH good AS (
  SELECT * FROM payloads
  WHERE feed = 'countries' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(body) = 'ARRAY'
), rows AS (
  SELECT pipeline_date, unnest(json_extract(body, '$[*]')) AS c,
         generate_subscripts(json_extract(body, '$[*]'), 1) AS position
  FROM good
), typed AS (
  SELECT json_extract_string(c, '$.cca3') AS country_code,
         coalesce(json_extract_string(c, '$.name.common'), 'Unknown') AS country_name,
         CASE WHEN json_extract_string(c, '$.population') IS NULL THEN 0
              ELSE TRY_CAST(TRY_CAST(json_extract_string(c, '$.population') AS DOUBLE) AS BIGINT) END AS population,
         coalesce(json_extract_string(c, '$.region'), 'Unknown') AS region,
         coalesce(json_extract_string(c, '$.subregion'), 'Unknown') AS subregion,
         coalesce(array_to_string(json_extract_string(c, '$.borders[*]'), ','), '') AS borders,
         TRY_CAST(json_extract_string(c, '$.latlng[0]') AS DOUBLE) AS latitude,
         TRY_CAST(json_extract_string(c, '$.latlng[1]') AS DOUBLE) AS longitude,
         position, pipeline_date
  FROM rows
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY country_code, pipeline_date ORDER BY position DESC) AS rn
  FROM typed WHERE country_code IN (SELECT country_code FROM country_watchlist)
)
SELECT country_code, country_name, population, region, subregion, borders, latitude, longitude, pipeline_date
FROM ranked WHERE rn = 1

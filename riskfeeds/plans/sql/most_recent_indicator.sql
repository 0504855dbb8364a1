-- Per run day, indicator and country: the newest non-NULL value with a year in 2022..2023.
WITH good AS (
  SELECT * FROM payloads
  WHERE feed = 'worldbank' AND status = 200 AND body IS NOT NULL AND json_valid(body)
    AND json_type(json_extract(body, '$[1]')) = 'ARRAY'
), rows AS (
  SELECT request_key, pipeline_date, unnest(json_extract(body, '$[1][*]')) AS e,
         generate_subscripts(json_extract(body, '$[1][*]'), 1) AS position
  FROM good
), typed AS (
  SELECT request_key AS indicator, pipeline_date, position,
         json_extract_string(e, '$.countryiso3code') AS country_code,
         TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) AS value,
         TRY_CAST(TRY_CAST(json_extract_string(e, '$.date') AS DOUBLE) AS INTEGER) AS year
  FROM rows
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY pipeline_date, indicator, country_code
                               ORDER BY year DESC, position DESC) AS rn
  FROM typed
  WHERE country_code IS NOT NULL AND country_code <> '' AND isfinite(value) AND year BETWEEN 2022 AND 2023
)
SELECT pipeline_date, indicator, country_code, year, value FROM ranked WHERE rn = 1

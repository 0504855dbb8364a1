-- One row per [period, value] pair of the first series of good legacy responses.
WITH good AS (
  SELECT * FROM payloads
  WHERE feed = 'eia_v1' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), rows AS (
  SELECT request_key, pipeline_date, unnest(json_extract(body, '$.series[0].data[*]')) AS p FROM good
)
SELECT request_key AS series_id, json_extract_string(p, '$[0]') AS period,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(p, '$[1]') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(p, '$[1]') AS DOUBLE) END AS value,
       pipeline_date
FROM rows

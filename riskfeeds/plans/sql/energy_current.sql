-- One (period, value) row per response.data element of good current-version responses.
WITH good AS (
  SELECT * FROM payloads
  WHERE feed = 'eia_v2' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), rows AS (
  SELECT request_key, pipeline_date, unnest(json_extract(body, '$.response.data[*]')) AS e FROM good
)
SELECT request_key AS series_id, coalesce(json_extract_string(e, '$.period'), '') AS period,
       CASE WHEN isfinite(TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE))
            THEN TRY_CAST(json_extract_string(e, '$.value') AS DOUBLE) END AS value,
       pipeline_date
FROM rows

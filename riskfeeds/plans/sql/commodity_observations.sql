-- One price row per observation of good commodity responses, skipping the '.' marker.
WITH good AS (
  SELECT * FROM payloads
  WHERE feed = 'fred' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), obs AS (
  SELECT pipeline_date, request_key, unnest(json_extract(body, '$.observations[*]')) AS o FROM good
), typed AS (
  SELECT pipeline_date, request_key, json_extract_string(o, '$.date') AS d,
         json_extract_string(o, '$.value') AS v FROM obs
)
SELECT pipeline_date, request_key AS series_id, TRY_CAST(d AS DATE) AS price_date,
       CASE WHEN isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS price_value,
       'FRED' AS source
FROM typed
WHERE v IS DISTINCT FROM '.'

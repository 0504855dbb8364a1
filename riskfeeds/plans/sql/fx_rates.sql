-- One currency row per entry of the rates object, dated with the run day.
WITH good AS (
  SELECT * FROM payloads
  WHERE feed = 'fx' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), entries AS (
  SELECT pipeline_date, body, unnest(json_keys(json_extract(body, '$.rates'))) AS ccy FROM good
  WHERE json_type(json_extract(body, '$.rates')) = 'OBJECT'
), typed AS (
  SELECT pipeline_date, ccy, json_extract_string(json_extract(body, '$.rates'), '$."' || ccy || '"') AS v FROM entries
)
SELECT pipeline_date AS price_date, 'FX_USD_' || ccy AS series_id, 'usd_to_' || lower(ccy) AS series_name,
       CASE WHEN isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS price_value,
       'FRANKFURTER' AS source, pipeline_date
FROM typed

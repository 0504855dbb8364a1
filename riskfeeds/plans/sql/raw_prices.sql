-- Rows the price load writes: run-day catalogued commodity prices and tracked exchange rates.
SELECT price_date, series_id, series_name, price_value, source, ingested_at, pipeline_date FROM (
  WITH fred AS (
    SELECT pipeline_date, request_key AS series_id, unnest(json_extract(body, '$.observations[*]')) AS o
    FROM payloads WHERE feed = 'fred' AND status = 200 AND body IS NOT NULL AND json_valid(body)
  ), fred_rows AS (
    SELECT TRY_CAST(json_extract_string(o, '$.date') AS DATE) AS price_date, f.series_id, c.series_name,
           TRY_CAST(json_extract_string(o, '$.value') AS DOUBLE) AS price_value, 'FRED' AS source, pipeline_date
    FROM fred f JOIN series_catalogue c ON c.series_id = f.series_id AND c.feed = 'fred'
    WHERE json_extract_string(o, '$.value') IS DISTINCT FROM '.'
      AND TRY_CAST(json_extract_string(o, '$.date') AS DATE) = pipeline_date
  ), fx AS (
    SELECT pipeline_date, body, unnest(json_keys(json_extract(body, '$.rates'))) AS ccy
    FROM payloads WHERE feed = 'fx' AND status = 200 AND body IS NOT NULL AND json_valid(body)
      AND json_type(json_extract(body, '$.rates')) = 'OBJECT'
  ), fx_rows AS (
    SELECT pipeline_date AS price_date, 'FX_USD_' || ccy AS series_id, 'usd_to_' || lower(ccy) AS series_name,
           TRY_CAST(json_extract_string(json_extract(body, '$.rates'), '$."' || ccy || '"') AS DOUBLE) AS price_value,
           'FRANKFURTER' AS source, pipeline_date
    FROM fx WHERE 'FX_USD_' || ccy IN (SELECT series_id FROM series_catalogue WHERE feed = 'fx')
  )
  SELECT price_date, series_id, series_name, CASE WHEN isfinite(price_value) THEN price_value END AS price_value,
         source, TIMESTAMP '2025-01-01 00:00:00' AS ingested_at, pipeline_date
  FROM (SELECT * FROM fred_rows UNION ALL SELECT * FROM fx_rows)
)

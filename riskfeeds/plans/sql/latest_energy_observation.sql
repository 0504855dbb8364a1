-- Newest counted period per series and run day, dropped when its value is NULL.
WITH cur AS (
  SELECT request_key AS series_id, pipeline_date, 'v2' AS api_version,
         unnest(json_extract(body, '$.response.data[*]')) AS e,
         generate_subscripts(json_extract(body, '$.response.data[*]'), 1) AS pos
  FROM payloads WHERE feed = 'eia_v2' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), cur_rows AS (
  SELECT series_id, pipeline_date, api_version, pos,
         coalesce(json_extract_string(e, '$.period'), '') AS period,
         json_extract_string(e, '$.value') AS v FROM cur
), failed AS (
  SELECT DISTINCT request_key AS series_id, pipeline_date FROM payloads
  WHERE feed = 'eia_v2' AND status IS NOT NULL AND status <> 200
), leg AS (
  SELECT request_key AS series_id, pipeline_date, 'v1' AS api_version,
         unnest(json_extract(body, '$.series[0].data[*]')) AS p,
         generate_subscripts(json_extract(body, '$.series[0].data[*]'), 1) AS pos
  FROM payloads WHERE feed = 'eia_v1' AND status = 200 AND body IS NOT NULL AND json_valid(body)
), leg_rows AS (
  SELECT l.series_id, l.pipeline_date, l.api_version, l.pos,
         json_extract_string(l.p, '$[0]') AS period, json_extract_string(l.p, '$[1]') AS v
  FROM leg l SEMI JOIN failed f ON l.series_id = f.series_id AND l.pipeline_date = f.pipeline_date
), merged AS (
  SELECT * FROM cur_rows
  WHERE replace(period, '-', '') >= strftime(pipeline_date, '%Y%m%d')
  UNION ALL SELECT * FROM leg_rows
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY series_id, pipeline_date
                               ORDER BY replace(period, '-', '') DESC NULLS LAST, pos ASC) AS rn
  FROM merged
)
SELECT series_id, period,
       CASE WHEN isfinite(TRY_CAST(v AS DOUBLE)) THEN TRY_CAST(v AS DOUBLE) END AS value,
       pipeline_date, api_version
FROM ranked
WHERE rn = 1 AND isfinite(TRY_CAST(v AS DOUBLE))

-- Runs of run days on which a watched key has no good response.
WITH rejected AS {{split_rejected_payloads}},
good AS (
  SELECT feed, request_key, pipeline_date FROM (SELECT feed, request_key, pipeline_date, status, body FROM payloads EXCEPT
    SELECT feed, request_key, pipeline_date, status, body FROM rejected)
), days AS (
  SELECT pipeline_date, row_number() OVER (ORDER BY pipeline_date) AS n FROM (SELECT DISTINCT pipeline_date FROM payloads)
), keys AS (
  SELECT feed, series_id AS request_key FROM series_catalogue WHERE feed IN ('fred', 'eia')
  UNION ALL SELECT 'weather', region_id FROM region_catalogue
  UNION ALL SELECT 'fx', 'USD'
), missing AS (
  SELECT k.feed, k.request_key, d.pipeline_date, d.n FROM keys k, days d
  WHERE NOT EXISTS (
    SELECT 1 FROM good g WHERE g.request_key = k.request_key AND g.pipeline_date = d.pipeline_date
      AND g.feed = CASE k.feed WHEN 'eia' THEN 'eia_v2' ELSE k.feed END)
  AND NOT (k.feed = 'eia'
    AND EXISTS (SELECT 1 FROM good g WHERE g.request_key = k.request_key AND g.pipeline_date = d.pipeline_date AND g.feed = 'eia_v1')
    AND EXISTS (SELECT 1 FROM payloads p WHERE p.request_key = k.request_key AND p.pipeline_date = d.pipeline_date
                AND p.feed = 'eia_v2' AND p.status <> 200))
), runs AS (
  SELECT *, n - row_number() OVER (PARTITION BY feed, request_key ORDER BY n) AS run FROM missing
)
SELECT feed, request_key, min(pipeline_date) AS gap_start, max(pipeline_date) AS gap_end, count(*) AS run_days
FROM runs GROUP BY feed, request_key, run

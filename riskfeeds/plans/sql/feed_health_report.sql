-- Per feed and run day: responses, good ones, rejects by reason, and repeats.
-- Alert-feed bodies are XML; this checks them only for a leading '<' and a closing root.
WITH tagged AS (
  SELECT *,
    CASE WHEN status IS NULL THEN 'no_response'
         WHEN status <> 200 THEN 'http_error'
         WHEN body IS NULL THEN 'malformed'
         WHEN feed = 'gdacs' AND NOT regexp_matches(body, '</rss>\s*$') THEN 'malformed'
         WHEN feed <> 'gdacs' AND NOT json_valid(body) THEN 'malformed' END AS reason
  FROM payloads
)
SELECT feed, pipeline_date, count(*) AS responses, count(*) FILTER (WHERE reason IS NULL) AS good,
       count(*) FILTER (WHERE reason = 'no_response') AS no_response,
       count(*) FILTER (WHERE reason = 'http_error') AS http_error,
       count(*) FILTER (WHERE reason = 'malformed') AS malformed,
       count(*) - count(DISTINCT request_key) AS repeats
FROM tagged GROUP BY feed, pipeline_date

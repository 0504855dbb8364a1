-- Rejected landed responses with their reason.
-- Alert-feed bodies are XML; this checks them only for a closing root element.
SELECT feed, request_key, pipeline_date, status, body,
  CASE WHEN status IS NULL THEN 'no_response'
       WHEN status <> 200 THEN 'http_error'
       ELSE 'malformed' END AS reason
FROM payloads
WHERE status IS NULL OR status <> 200 OR body IS NULL
   OR (feed = 'gdacs' AND NOT regexp_matches(body, '</rss>\s*$'))
   OR (feed <> 'gdacs' AND NOT json_valid(body))

-- Distinct events naming each snapshot country as an actor, beside its size and grade.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM {{staged_conflicts}} s),
members AS (
  SELECT DISTINCT event_id, code, severity_level FROM (
    SELECT event_id, actor1_country AS code, severity_level FROM ev
    UNION ALL SELECT event_id, actor2_country, severity_level FROM ev
  ) WHERE code IS NOT NULL
),
counts AS (
  SELECT code, count(*) AS events, count(*) FILTER (WHERE severity_level = 'EXTREME') AS extreme_events
  FROM members GROUP BY code
)
SELECT c.country_code, c.country_name, c.gdp_billions_usd, c.trade_vulnerability,
       coalesce(n.events, 0) AS events, coalesce(n.extreme_events, 0) AS extreme_events
FROM {{staged_countries}} c LEFT JOIN counts n ON n.code = c.country_code

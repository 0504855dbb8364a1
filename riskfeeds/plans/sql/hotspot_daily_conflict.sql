-- Distinct events, mentions and mean impact per day, hotspot actor and event type.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM {{staged_conflicts}} s),
members AS (
  SELECT DISTINCT e.event_id, e.event_date, e.event_type, e.num_mentions, e.goldstein_scale, h.country_code AS hotspot_code
  FROM ev e JOIN country_watchlist h ON h.is_hotspot AND h.country_code IN (e.actor1_country, e.actor2_country)
)
SELECT event_date, hotspot_code, event_type, count(*) AS events, sum(num_mentions) AS mentions,
       avg(goldstein_scale) AS avg_goldstein
FROM members GROUP BY event_date, hotspot_code, event_type

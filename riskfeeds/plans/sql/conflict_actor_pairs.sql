-- Daily distinct events per directed pair of cleaned actor countries, one side a hotspot.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM {{staged_conflicts}} s)
SELECT event_date, actor1_country, actor2_country, count(*) AS events, avg(goldstein_scale) AS avg_goldstein
FROM ev
WHERE actor1_country IS NOT NULL AND actor2_country IS NOT NULL
  AND (actor1_country IN (SELECT country_code FROM country_watchlist WHERE is_hotspot)
    OR actor2_country IN (SELECT country_code FROM country_watchlist WHERE is_hotspot))
GROUP BY event_date, actor1_country, actor2_country

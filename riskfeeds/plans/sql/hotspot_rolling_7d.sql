-- Daily and trailing seven-day distinct events per hotspot over the whole event-day span.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM {{staged_conflicts}} s),
members AS (
  SELECT DISTINCT e.event_id, e.event_date, h.country_code AS hotspot_code
  FROM ev e JOIN country_watchlist h ON h.is_hotspot AND h.country_code IN (e.actor1_country, e.actor2_country)
),
days AS (
  SELECT CAST(unnest(generate_series(min(event_date), max(event_date), INTERVAL 1 DAY)) AS DATE) AS day FROM ev
),
grid AS (SELECT h.country_code AS hotspot_code, d.day FROM country_watchlist h, days d WHERE h.is_hotspot)
SELECT g.hotspot_code, g.day,
       (SELECT count(*) FROM members m WHERE m.hotspot_code = g.hotspot_code AND m.event_date = g.day) AS events_1d,
       (SELECT count(*) FROM members m WHERE m.hotspot_code = g.hotspot_code
          AND m.event_date BETWEEN g.day - 6 AND g.day) AS events_7d
FROM grid g

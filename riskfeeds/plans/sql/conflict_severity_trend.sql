-- Distinct events per day and severity level, with the level's share of the day.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM {{staged_conflicts}} s),
c AS (SELECT event_date, severity_level, count(*) AS events FROM ev GROUP BY 1, 2)
SELECT event_date, severity_level, events, events / sum(events) OVER (PARTITION BY event_date) AS share FROM c

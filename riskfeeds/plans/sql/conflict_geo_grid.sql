-- Monthly distinct events per one-degree cell.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM {{staged_conflicts}} s WHERE latitude IS NOT NULL AND longitude IS NOT NULL)
SELECT date_trunc('month', event_date)::DATE AS month, CAST(floor(latitude) AS INTEGER) AS cell_lat,
       CAST(floor(longitude) AS INTEGER) AS cell_lon, count(*) AS events, avg(avg_tone) AS avg_tone,
       max(num_mentions) AS max_mentions
FROM ev GROUP BY 1, 2, 3

-- The ten locations with the most distinct events per month.
WITH ev AS (SELECT DISTINCT ON (event_id) * FROM {{staged_conflicts}} s WHERE location_name IS NOT NULL),
c AS (SELECT date_trunc('month', event_date)::DATE AS month, location_name, count(*) AS events FROM ev GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY events DESC, location_name ASC) AS rank FROM c)
SELECT month, CAST(rank AS INTEGER) AS rank, location_name, events FROM r WHERE rank <= 10

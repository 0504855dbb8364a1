-- Distinct disruptive events per event day and type among rows that arrived at most two days late.
WITH s AS {{select_disruptions}},
d AS (
  SELECT GLOBALEVENTID,
         CAST(strptime(CAST(SQLDATE AS VARCHAR), '%Y%m%d') AS DATE) AS event_date,
         CAST(strptime(substr(CAST(DATEADDED AS VARCHAR), 1, 8), '%Y%m%d') AS DATE) AS arrival_date,
         CASE EventRootCode WHEN '14' THEN 'PROTEST' WHEN '17' THEN 'COERCE' WHEN '18' THEN 'ASSAULT'
              WHEN '19' THEN 'FIGHT' WHEN '20' THEN 'MASS_VIOLENCE' ELSE 'OTHER' END AS event_type
  FROM s
)
SELECT event_date, event_type, count(DISTINCT GLOBALEVENTID) AS events
FROM d WHERE arrival_date - event_date <= 2 GROUP BY 1, 2

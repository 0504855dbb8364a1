-- (arrival day, event day) pairs of disruptions that arrived more than a day late.
WITH s AS {{select_disruptions}},
d AS (
  SELECT CAST(strptime(substr(CAST(DATEADDED AS VARCHAR), 1, 8), '%Y%m%d') AS DATE) AS arrival_date,
         CAST(strptime(CAST(SQLDATE AS VARCHAR), '%Y%m%d') AS DATE) AS event_date, GLOBALEVENTID
  FROM s
)
SELECT arrival_date, event_date, count(*) AS late_rows, count(DISTINCT GLOBALEVENTID) AS late_events
FROM d WHERE arrival_date - event_date > 1 GROUP BY 1, 2

-- Disruption type from the exact root code text.
SELECT GLOBALEVENTID, EventRootCode,
       CASE EventRootCode WHEN '14' THEN 'PROTEST' WHEN '17' THEN 'COERCE' WHEN '18' THEN 'ASSAULT'
            WHEN '19' THEN 'FIGHT' WHEN '20' THEN 'MASS_VIOLENCE' ELSE 'OTHER' END AS event_type
FROM gdelt_events

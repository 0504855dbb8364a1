-- Rows the conflict load writes for every valid event day.
SELECT GLOBALEVENTID AS global_event_id,
       CAST(strptime(CAST(SQLDATE AS VARCHAR), '%Y%m%d') AS DATE) AS event_date,
       Actor1CountryCode AS actor1_country, Actor1Name AS actor1_name,
       Actor2CountryCode AS actor2_country, Actor2Name AS actor2_name,
       EventCode AS event_code, EventRootCode AS event_root_code,
       CASE EventRootCode WHEN '14' THEN 'PROTEST' WHEN '17' THEN 'COERCE' WHEN '18' THEN 'ASSAULT'
            WHEN '19' THEN 'FIGHT' WHEN '20' THEN 'MASS_VIOLENCE' ELSE 'OTHER' END AS event_type,
       CASE WHEN isfinite(GoldsteinScale) THEN GoldsteinScale END AS goldstein_scale,
       NumMentions AS num_mentions, NumSources AS num_sources, NumArticles AS num_articles,
       CASE WHEN isfinite(AvgTone) THEN AvgTone END AS avg_tone,
       CASE WHEN isfinite(ActionGeo_Lat) THEN ActionGeo_Lat END AS action_lat,
       CASE WHEN isfinite(ActionGeo_Long) THEN ActionGeo_Long END AS action_lon,
       ActionGeo_CountryCode AS action_country, ActionGeo_FullName AS action_location_name,
       SOURCEURL AS source_url, TIMESTAMP '2025-01-01 00:00:00' AS ingested_at,
       CAST(strptime(CAST(SQLDATE AS VARCHAR), '%Y%m%d') AS DATE) AS pipeline_date
FROM {{select_disruptions}} s

-- The source's used columns under snake-case names, with the parsed event day.
SELECT GLOBALEVENTID AS global_event_id,
       CASE WHEN length(CAST(SQLDATE AS VARCHAR)) = 8
            THEN CAST(try_strptime(CAST(SQLDATE AS VARCHAR), '%Y%m%d') AS DATE) END AS event_date,
       Actor1CountryCode AS actor1_country, Actor1Name AS actor1_name,
       Actor2CountryCode AS actor2_country, Actor2Name AS actor2_name,
       EventCode AS event_code, EventRootCode AS event_root_code, GoldsteinScale AS goldstein_scale,
       NumMentions AS num_mentions, NumSources AS num_sources, NumArticles AS num_articles, AvgTone AS avg_tone,
       ActionGeo_Lat AS action_lat, ActionGeo_Long AS action_lon, ActionGeo_CountryCode AS action_country,
       ActionGeo_FullName AS action_location_name, SOURCEURL AS source_url
FROM gdelt_events

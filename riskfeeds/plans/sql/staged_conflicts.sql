-- Staged hotspot disruptions, every valid event day (shared by the conflict reports).
WITH src AS (
  SELECT e.*, CAST(try_strptime(CAST(SQLDATE AS VARCHAR), '%Y%m%d') AS DATE) AS event_date
  FROM gdelt_events e
  WHERE length(CAST(SQLDATE AS VARCHAR)) = 8
    AND try_strptime(CAST(SQLDATE AS VARCHAR), '%Y%m%d') IS NOT NULL
    AND EventRootCode IN ('14', '17', '18', '19', '20')
    AND (Actor1CountryCode IN (SELECT country_code FROM country_watchlist WHERE is_hotspot)
      OR Actor2CountryCode IN (SELECT country_code FROM country_watchlist WHERE is_hotspot)
      OR ActionGeo_CountryCode IN (SELECT country_code FROM country_watchlist WHERE is_hotspot))
)
SELECT CAST(GLOBALEVENTID AS VARCHAR) AS event_id, event_date, EventCode AS event_code,
       EventRootCode AS event_root_code,
       CASE EventRootCode WHEN '14' THEN 'PROTEST' WHEN '17' THEN 'COERCE' WHEN '18' THEN 'ASSAULT'
            WHEN '19' THEN 'FIGHT' WHEN '20' THEN 'MASS_VIOLENCE' ELSE 'OTHER' END AS event_type,
       upper(regexp_replace(Actor1CountryCode, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS actor1_country,
       array_to_string(list_transform(regexp_extract_all(Actor1Name, '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']+'),
                       lambda x: upper(x[1]) || lower(x[2:])), '') AS actor1_name,
       upper(regexp_replace(Actor2CountryCode, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS actor2_country,
       array_to_string(list_transform(regexp_extract_all(Actor2Name, '[\p{L}\p{N}'']+|[^\p{L}\p{N}'']+'),
                       lambda x: upper(x[1]) || lower(x[2:])), '') AS actor2_name,
       GoldsteinScale AS goldstein_scale, abs(GoldsteinScale) AS severity_abs,
       CASE WHEN GoldsteinScale <= -8 THEN 'EXTREME' WHEN GoldsteinScale <= -5 THEN 'HIGH'
            WHEN GoldsteinScale <= -2 THEN 'MODERATE' ELSE 'LOW' END AS severity_level,
       NumMentions AS num_mentions, NumSources AS num_sources, NumArticles AS num_articles, AvgTone AS avg_tone,
       ActionGeo_Lat AS latitude, ActionGeo_Long AS longitude,
       upper(regexp_replace(ActionGeo_CountryCode, '^[\t\n\x0B\f\r\x{85}\p{Z}]+|[\t\n\x0B\f\r\x{85}\p{Z}]+$', '', 'g')) AS country_code,
       ActionGeo_FullName AS location_name, SOURCEURL AS source_url,
       TIMESTAMP '2025-01-01 00:00:00' AS ingested_at, event_date AS pipeline_date
FROM src

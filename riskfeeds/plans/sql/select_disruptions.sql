-- Hotspot disruptions over every valid event day, source columns unchanged.
SELECT e.*
FROM gdelt_events e
WHERE length(CAST(e.SQLDATE AS VARCHAR)) = 8
  AND try_strptime(CAST(e.SQLDATE AS VARCHAR), '%Y%m%d') IS NOT NULL
  AND e.EventRootCode IN ('14', '17', '18', '19', '20')
  AND (e.Actor1CountryCode IN (SELECT country_code FROM country_watchlist WHERE is_hotspot)
    OR e.Actor2CountryCode IN (SELECT country_code FROM country_watchlist WHERE is_hotspot)
    OR e.ActionGeo_CountryCode IN (SELECT country_code FROM country_watchlist WHERE is_hotspot))

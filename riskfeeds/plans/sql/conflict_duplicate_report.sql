-- Event ids delivered more than once, and whether all copies agree in every column.
SELECT GLOBALEVENTID, count(*) AS copies,
       count(DISTINCT struct_pack(SQLDATE, DATEADDED, Actor1CountryCode, Actor1Name, Actor2CountryCode, Actor2Name,
             EventCode, EventRootCode, GoldsteinScale, NumMentions, NumSources, NumArticles, AvgTone,
             ActionGeo_Lat, ActionGeo_Long, ActionGeo_CountryCode, ActionGeo_FullName, SOURCEURL)) = 1 AS identical
FROM gdelt_events GROUP BY GLOBALEVENTID HAVING count(*) > 1

-- Profiles of the latest day whose metadata names a tracked code, stamped.
WITH profiles AS {{country_profiles}},
good AS (
  SELECT pipeline_date, unnest(json_extract(body, '$[*]')) AS c FROM payloads
  WHERE feed = 'countries' AND status = 200 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'ARRAY'
),
day AS (
  SELECT max(pipeline_date) AS d FROM good
  WHERE json_extract_string(c, '$.cca3') IN (SELECT country_code FROM country_watchlist)
)
SELECT country_code, country_name, population, region, subregion, borders, latitude, longitude,
       gdp_usd, trade_pct_of_gdp, imports_pct_of_gdp, TIMESTAMP '2025-01-01 00:00:00' AS ingested_at, pipeline_date
FROM profiles WHERE pipeline_date = (SELECT d FROM day)

-- The staged country snapshot: GDP in billions and the trade vulnerability grade.
SELECT country_code, country_name, population, region, subregion, borders, latitude, longitude, gdp_usd,
       CASE WHEN gdp_usd IS NULL THEN NULL ELSE sign(gdp_usd) * floor(abs(gdp_usd) / 1e7 + 0.5) / 100 END AS gdp_billions_usd,
       trade_pct_of_gdp, imports_pct_of_gdp,
       CASE WHEN trade_pct_of_gdp > 100 THEN 'EXTREME' WHEN trade_pct_of_gdp > 60 THEN 'HIGH'
            WHEN trade_pct_of_gdp > 30 THEN 'MODERATE' ELSE 'LOW' END AS trade_vulnerability,
       ingested_at, pipeline_date
FROM {{country_snapshot}} s WHERE country_code IS NOT NULL

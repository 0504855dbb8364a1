-- One row per run day and country, one column per indicator.
SELECT pipeline_date, country_code,
       max(value) FILTER (WHERE indicator = 'NY.GDP.MKTP.CD') AS gdp_usd,
       max(value) FILTER (WHERE indicator = 'NE.TRD.GNFS.ZS') AS trade_pct_of_gdp,
       max(value) FILTER (WHERE indicator = 'NE.IMP.GNFS.ZS') AS imports_pct_of_gdp
FROM {{most_recent_indicator}} m GROUP BY 1, 2

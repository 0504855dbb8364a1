-- Per listed commodity and month: regions observed, region-days, and extreme region-days.
WITH w AS {{staged_weather}},
listed AS (
  SELECT DISTINCT trim(c) AS commodity, region_id, observation_date,
         (wind_severity IN ('HIGH', 'EXTREME') OR precipitation_mm >= 20) AS x
  FROM w, unnest(string_split(commodities_affected, ',')) AS t(c)
  WHERE commodities_affected IS NOT NULL
), days AS (
  SELECT commodity, region_id, observation_date, max(CAST(coalesce(x, false) AS INTEGER)) AS x
  FROM listed WHERE commodity <> '' GROUP BY 1, 2, 3
)
SELECT commodity, date_trunc('month', observation_date)::DATE AS month, count(DISTINCT region_id) AS regions,
       count(*) AS region_days, sum(x) AS extreme_region_days
FROM days GROUP BY 1, 2

-- Observed, high-wind and heavy-rain days and peak wind per region and month.
WITH w AS {{staged_weather}}
SELECT region_id, date_trunc('month', observation_date)::DATE AS month, count(DISTINCT observation_date) AS days,
       count(DISTINCT observation_date) FILTER (WHERE wind_severity IN ('HIGH', 'EXTREME')) AS high_wind_days,
       count(DISTINCT observation_date) FILTER (WHERE precipitation_mm >= 20) AS heavy_rain_days,
       max(wind_max_kmh) AS max_wind_kmh
FROM w GROUP BY 1, 2

-- Metadata rows of watchlist codes, exactly as given.
SELECT * FROM {{country_metadata}} m WHERE country_code IN (SELECT country_code FROM country_watchlist)

"""Spark jobs that turn landed disruption feeds into typed, cleaned and classified tables.

Sources are the conflict event table and a landing table of raw feed responses
(prices, currencies, disaster alerts, earthquakes, weather, energy, countries and
development indicators). Every step is a DataFrame function, so one job can load a
single day or backfill years.
"""

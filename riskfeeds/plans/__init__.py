"""Jobs: sinks, the daily and weekly loads, refresh runs, views, and the named queries
that run them over a folder of source tables."""

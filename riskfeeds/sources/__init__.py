"""Readers: source tables and raw tables with declared schemas, landed response files,
and the split of landed responses into good and rejected rows."""

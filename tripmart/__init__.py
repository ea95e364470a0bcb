"""tripmart: taxi-trip analytics on Spark.

Validates and loads monthly trip files, cleans and enriches the trips, builds
fact, zone and daily tables, answers revenue, trend, demand and payment
questions with date and zone filters, and reports data-quality failures,
stale data, volume drops and anomalies. Every result is a Spark DataFrame.

Layout:

- ``functions``: column expressions (zone-name cleaning, trip minutes, speed,
  payment labels, rounding).
- ``sources``: reading trip files, validating their columns, the zone lookup
  and its CSV seed, stored report requests.
- ``operators``: DataFrame-to-DataFrame steps (staging, enrichment, reports,
  data checks, monitors, sketches).
- ``plans``: named queries that read a folder of tables and return a result.
- ``jobs``: writing jobs (ingest, marts, monitoring, incremental upserts).
- ``streaming``: file-arrival streams feeding the raw table and daily stats.
"""

__version__ = "0.1.0"

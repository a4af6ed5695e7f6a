"""aeris: hourly environmental-risk analytics on Apache Spark.

The package turns landed weather, air-quality and weather-alert responses into
keyed current tables, and builds location risk marts, reports, data-quality
checks and streaming state from them. Everything is expressed with the
DataFrame API so Catalyst plans it and the work scales with the data:

* ``aeris.functions``  -- scalar ``Column`` expressions (bands, score, time, text)
* ``aeris.sources``    -- table schemas and scans, payload validation and
  flattening, request planning, fetching and sinks
* ``aeris.operators``  -- DataFrame -> DataFrame operators (upsert, trailing
  windows, joins, marts, reports, checks, location seeding)
* ``aeris.plans``      -- runnable jobs ``job(spark, tables_dir, ...)`` that read
  tables from a folder and return the result DataFrame
* ``aeris.streaming``  -- Structured Streaming jobs that keep the current
  tables up to date with a checkpoint
"""

__version__ = "0.1.0"

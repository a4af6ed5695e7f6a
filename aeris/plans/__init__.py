"""Runnable jobs: ``job(spark, tables_dir, ...) -> DataFrame``.

``tables_dir`` is a folder holding one Parquet table per base table
(``cities.parquet``, ``weather_hourly.parquet`` ...). Parameters such as the
reporting clock ``as_of`` or a location name are keyword arguments.
"""

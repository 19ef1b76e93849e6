"""ridelake: Spark jobs that load, clean, profile and query for-hire trip records.

The library is a set of functions from DataFrame to DataFrame, chained with
``DataFrame.transform``. Sources take a session and a path, sinks take a
DataFrame and a table location, and the query functions in ``ridelake.plans``
take ``(spark, base_dir)`` where ``base_dir`` holds one Parquet file per input
table (``trips.parquet``, ``passengers.parquet`` ...).
"""

__version__ = "0.1.0"

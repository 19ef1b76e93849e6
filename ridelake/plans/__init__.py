"""Query jobs. Each takes ``(spark, base_dir)``, where ``base_dir`` holds one
Parquet file per input table, and returns a lazy DataFrame. Reference SQL for
DuckDB, where a result can be stated in SQL, sits beside each job as a
module-level ``*_SQL`` constant over views named after the input tables."""

"""Writers: Parquet folders, date-partitioned folders and catalog tables."""

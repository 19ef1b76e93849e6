"""Folder sinks: plain Parquet and one subfolder per date."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_parquet(df: DataFrame, path: str) -> None:
    """Save ``df`` as Parquet, replacing whatever the folder held."""
    df.write.mode("overwrite").parquet(path)


def write_by_date(df: DataFrame, path: str, col: str = "request_date") -> None:
    """One subfolder ``col=value`` per date, all in one job.

    Only the dates present in ``df`` are replaced; other subfolders stay.
    The ``rebalance`` hint lets adaptive execution split a busy date over
    several tasks and merge quiet ones, so files stay near the advisory size
    instead of one file per date per input task.
    """
    (df.hint("rebalance", col).write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic")
     .partitionBy(col).parquet(path))

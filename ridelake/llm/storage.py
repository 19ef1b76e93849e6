"""Intermediate tables in the shared folder that the session names for checkpoints."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ridelake.session import checkpoint_dir


def shared_folder(spark: SparkSession, name: str) -> str:
    """The path of a new folder, visible to the driver and every executor."""
    return f"{checkpoint_dir(spark).rstrip('/')}/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet and read back: later steps neither repeat
    its work nor depend on the executors that did it."""
    path = shared_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)

"""Per-day trip counts kept current as cleaned trip files land in a folder.

A file stream over an append-only landing folder, aggregated by request
date. The state is one counter per date, so there is no watermark: a late
row still counts under its own date, as a full recount would. Each trigger
writes the complete table of counts to a subfolder of its own, as one file that
appears whole, and readers take the newest: they never meet a result that is
half written. Progress lives in
the checkpoint folder, so a stopped query resumes where it left off and never
counts a file twice.

Point the stream at a folder that is only added to: a folder whose
partitions get overwritten would be counted again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from ridelake.schemas import CLEAN_TRIP_SCHEMA

REFRESH = "2 minutes"


def land_files(df: DataFrame, landing: str) -> None:
    """Add a batch of cleaned trips to the landing folder as new files."""
    df.write.mode("append").parquet(landing)


def daily_counts_query(spark: SparkSession, landing: str, output: str, checkpoint: str,
                       available_now: bool = False, refresh: str = REFRESH) -> StreamingQuery:
    """Start the stream: landing files in, complete per-day counts out.

    ``available_now`` processes what has landed and stops (for scheduled
    runs); otherwise the counts refresh every ``refresh``.
    """
    stream = spark.readStream.schema(CLEAN_TRIP_SCHEMA).parquet(landing)
    counts = stream.groupBy("request_date").agg(F.count(F.lit(1)).alias("row_count"))

    def publish(batch: DataFrame, epoch: int) -> None:
        # A batch that is run again after a failure replaces only its own folder.
        batch.coalesce(1).write.mode("overwrite").parquet(f"{output.rstrip('/')}/batch={epoch}")

    writer = (counts.writeStream.outputMode("complete").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=refresh)
    return writer.start()


def read_counts(spark: SparkSession, output: str) -> DataFrame:
    """The latest published counts (no rows before the first trigger)."""
    from ridelake.sinks.tables import read_folder

    schema = T.StructType.fromDDL("request_date date, row_count bigint, batch int")
    counts = read_folder(spark, output, schema)
    newest = counts.agg(F.max("batch")).first()[0]
    return counts.where(F.col("batch") == newest).select("request_date", "row_count")

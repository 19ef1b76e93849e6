"""The cleaned trip table kept current while raw deliveries land in a folder.

Each delivery lands as a folder ``delivery=N`` of raw trip files, with rising
numbers. The newest delivery that holds a trip decides its record: it replaces
the older one, and takes the trip out of the table if it isn't valid. Every batch
of the stream is one load of the versioned table, which rewrites only the dates
that it touches. A batch that runs again after a stop gives the same table, and
readers see all of a batch or nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ridelake.operators.broadcasting import summary_side
from ridelake.operators.cleaning import clean_trips
from ridelake.operators.windows import null_safe_join
from ridelake.schemas import RAW_TRIP_COLUMNS, RAW_TRIP_TYPES
from ridelake.session import checkpoint_dir
from ridelake.sinks import history as hist
from ridelake.sinks.history import VersionedTable


def newest_records(deliveries: DataFrame) -> DataFrame:
    """One raw record per ``trip_id``, from the delivery with the highest number."""
    rest = [c for c in RAW_TRIP_COLUMNS if c != "trip_id"]
    newest = deliveries.groupBy("trip_id").agg(F.max_by(F.struct(*rest), "delivery").alias("record"))
    return newest.select("trip_id", "record.*")


def apply_records(records: DataFrame, vt: VersionedTable) -> int:
    """Let raw ``records`` (one per trip) replace those of the same trips in the cleaned table. Returns the load id."""
    spark = records.sparkSession
    fresh = clean_trips(records, ("trip_id",))
    log = hist.load_log(spark, vt)
    if log is None:
        return hist.load(fresh, vt, "replace")
    # The log's state, not the table's name: a load that stopped before it was logged doesn't count.
    now = hist.read_as_of(spark, vt, log.agg(F.max("load_id")).first()[0], fresh.schema).select(*fresh.columns)
    ids = records.select("trip_id")
    old_dates = now.join(ids, "trip_id", "left_semi").select(vt.key)
    touched = summary_side(old_dates.union(fresh.select(vt.key)).distinct())
    # Only a plain filter keeps Spark from opening the other dates' folders; the join doesn't.
    dates = [r[0] for r in touched.select(F.col(vt.key).cast("string")).collect()]
    near = now.where(F.col(vt.key).isNull() | F.col(vt.key).cast("string").isin(dates))
    kept = null_safe_join(near, touched, [vt.key], "left_semi").join(ids, "trip_id", "left_anti")
    return hist.load(kept.unionByName(fresh), vt, "overwrite", replaced=touched)


def trip_table_query(spark: SparkSession, landing: str, vt: VersionedTable, checkpoint: str,
                     available_now: bool = False, refresh: str = "2 minutes") -> StreamingQuery:
    """Start the stream: raw deliveries in, the cleaned trip table out.

    ``available_now`` processes what has landed and stops; otherwise the
    table is brought up to date every ``refresh``.
    """
    schema = ", ".join(f"{c} {t}" for c, t in RAW_TRIP_TYPES.items()) + ", delivery int"

    def update(batch: DataFrame, epoch: int) -> None:
        checkpoint_dir(batch.sparkSession)
        apply_records(newest_records(batch).checkpoint(), vt)

    writer = (spark.readStream.schema(schema).parquet(landing).writeStream.foreachBatch(update)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=refresh)
    return writer.start()

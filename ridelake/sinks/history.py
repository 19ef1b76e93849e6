"""Load history for a partitioned table: every load is kept, so earlier
states can be read back and restored.

Parquet tables have no snapshots. So each load is written once, to a history
folder partitioned by ``(load_id, <partition column>)``, and a load log records
``(load_id, mode, from_load, partition value, rows)``. The state after load ``N``
is, for each partition value, the rows of the last load up to ``N`` that replaced
it, plus the rows appended after that load:

* mode ``replace`` (and ``restore``) replaces every partition;
* mode ``overwrite`` replaces the partitions it holds;
* mode ``append`` replaces nothing.

The table itself holds no files. Its name is a view of a catalog entry whose
partitions are just the folders of the history that are visible now. A load adds an
entry and then points the view there, in one step, so readers see all of a load or
nothing. A restore writes no rows: it logs the folders of the earlier state (hence
``from_load``) and shows them again.
One writer per table is assumed; load ids come from the log.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridelake.operators.relational import broadcast_if_small
from ridelake.sinks import tables as sink
from ridelake.sinks.tables import TARGET_FILE_BYTES, TableRef

REPLACING_MODES = ("replace", "restore")
# Partitions named in one statement to the catalog.
ADDED_AT_ONCE = 500


@dataclass(frozen=True)
class VersionedTable:
    """A table's name, and the folders of its history and load log."""

    table: TableRef
    history_path: str
    log_path: str

    @property
    def key(self) -> str:
        return self.table.partition_by[0]


def versioned(name: str, root: str, partition_by: str = "request_date") -> VersionedTable:
    """A versioned table whose history and log live below ``root``."""
    root = root.rstrip("/")
    return VersionedTable(TableRef(name, f"{root}/data", (partition_by,)),
                          f"{root}/history", f"{root}/loads")


def load_log(spark: SparkSession, vt: VersionedTable) -> DataFrame | None:
    return sink.try_read(spark, vt.log_path)


def next_load_id(spark: SparkSession, vt: VersionedTable) -> int:
    """One more than any load in the log, or in the history of a load that stopped before it was logged."""
    log, files = load_log(spark, vt), None
    if sink.try_read(spark, vt.history_path) is not None:
        # The folders' names have the ids: a row for each file, and none is opened.
        files = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(vt.history_path)
    newest = [found.agg(F.max("load_id")).first()[0] for found in (log, files) if found is not None]
    return max((int(n or 0) for n in newest), default=0) + 1


def show_loads(spark: SparkSession, vt: VersionedTable, load_id: int, pairs: DataFrame, schema: T.StructType) -> None:
    """Let the table's name stand for the history folders in ``pairs`` (``load_id`` and partition value).

    The entry before this one stays for queries that have begun to read it; older
    ones leave the catalog. The folders are never touched.
    """
    entry = TableRef(f"{vt.table.name}_load_{load_id}", vt.history_path, ("load_id", vt.key))
    spark.sql(f"DROP TABLE IF EXISTS {entry.name}")
    sink.declare(spark, entry, T.StructType([*(f for f in schema if f.name != vt.key), T.StructField("load_id", T.IntegerType()), schema[vt.key]]))
    # One pair for each folder, as the catalog itself holds them.
    text = F.regexp_replace(F.col(vt.key).cast("string"), r"(['\\])", r"\\$1")
    value = F.coalesce(F.concat(F.lit("'"), text, F.lit("'")), F.lit("NULL"))
    parts = [r[0] for r in pairs.select(F.format_string(f"PARTITION (load_id = %d, `{vt.key}` = %s)", "load_id", value)).collect()]
    for i in range(0, len(parts), ADDED_AT_ONCE):
        spark.sql(f"ALTER TABLE {entry.name} ADD IF NOT EXISTS {' '.join(parts[i:i + ADDED_AT_ONCE])}")
    columns = ", ".join(f"`{c}`" for c in schema.names)
    spark.sql(f"CREATE OR REPLACE VIEW {vt.table.name} AS SELECT {columns} FROM {entry.name}")
    prefix = f"{vt.table.name.rsplit('.', 1)[-1]}_load_".lower()
    places = f" IN {vt.table.database}" if vt.table.database else ""
    names = [r["tableName"] for r in spark.sql(f"SHOW TABLES{places} LIKE '{prefix}*'").collect()]
    numbers = sorted(int(n[len(prefix):]) for n in names if n[len(prefix):].isdigit())
    for old in numbers[:-2]:
        spark.sql(f"DROP TABLE IF EXISTS {vt.table.name}_load_{old}")


def reopen(spark: SparkSession, vt: VersionedTable) -> DataFrame:
    """The table as its log has it, for a session whose catalog doesn't know it yet."""
    log, history = load_log(spark, vt), sink.try_read(spark, vt.history_path)
    if log is None or history is None:
        raise ValueError("no rows were ever loaded")
    last = log.agg(F.max("load_id")).first()[0]
    schema = T.StructType([f for f in history.schema if f.name != "load_id"])
    show_loads(spark, vt, last, visible_loads(spark, vt, last), schema)
    return spark.table(vt.table.name)


def load(df: DataFrame, vt: VersionedTable, mode: str, target_bytes: int | None = TARGET_FILE_BYTES,
         replaced: DataFrame | None = None) -> int:
    """Write one load of ``df`` with ``mode`` (``replace``, ``overwrite``, ``append``,
    or ``create_or_overwrite``), show it in the table and log it. Returns the load id.

    Rows are computed and written once. A load counts once it is logged: the next
    load starts from the log, so one that failed can simply be run again.
    An ``overwrite`` also empties the partition values in ``replaced`` that it holds no rows of.
    """
    spark = df.sparkSession
    if mode == "create_or_overwrite":
        mode = "overwrite" if load_log(spark, vt) is not None else "replace"
    if mode not in ("replace", "overwrite", "append"):
        raise ValueError(f"unknown load mode {mode!r}")
    load_id = next_load_id(spark, vt)
    sink.write_files(df.withColumn("load_id", F.lit(load_id)), vt.history_path, "append", ("load_id", vt.key), target_bytes)
    history_schema = T.StructType([*df.schema.fields, T.StructField("load_id", T.IntegerType())])
    batch = sink.read_folder(spark, vt.history_path, history_schema).filter(F.col("load_id") == load_id)
    held = batch.groupBy(F.col(vt.key).alias("partition_value")).agg(F.count(F.lit(1)).alias("rows"))
    if replaced is not None:
        emptied = replaced.select(F.col(vt.key).alias("partition_value"), F.lit(0).cast("long").alias("rows"))
        held = held.unionByName(emptied).groupBy("partition_value").agg(F.sum("rows").alias("rows"))
    held = held.persist()  # one row for each folder; the table and the log need it several times
    try:
        _finish(spark, vt, load_id, mode, held.withColumn("from_load", F.lit(load_id)), df.schema)
    finally:
        held.unpersist()
    return load_id


def _finish(spark: SparkSession, vt: VersionedTable, load_id: int, mode: str, held: DataFrame, schema: T.StructType) -> None:
    """Show a load that ``held`` these folders (``from_load, partition_value, rows``), then log it."""
    if mode in REPLACING_MODES:
        # A replacing load is logged even when it holds no rows.
        held = held.unionByName(spark.range(1).select(
            F.lit(None).cast(held.schema["partition_value"].dataType).alias("partition_value"),
            F.lit(0).cast("long").alias("rows"), F.lit(load_id).alias("from_load")))
    entries = held.select(F.lit(load_id).alias("load_id"), F.lit(mode).alias("mode"), "from_load", "partition_value", "rows")
    log = load_log(spark, vt)
    show_loads(spark, vt, load_id, _visible(vt, log.select(*entries.columns).union(entries) if log is not None else entries), schema)
    entries.withColumn("logged_at", F.localtimestamp()).coalesce(1).write.mode("append").parquet(vt.log_path)


def _visible(vt: VersionedTable, log: DataFrame) -> DataFrame:
    last_full = log.filter(F.col("mode").isin(*REPLACING_MODES)).agg(F.max("load_id")).scalar()
    last_over = (log.filter(F.col("mode") == "overwrite").groupBy("partition_value")
                 .agg(F.max("load_id").alias("last_over"))
                 .withColumnRenamed("partition_value", "__over_value"))
    pairs = (log.filter("rows > 0")
             .join(last_over, F.col("partition_value").eqNullSafe(F.col("__over_value")), "left")
             .drop("__over_value"))
    start = F.greatest(F.coalesce(last_full, F.lit(0)), F.coalesce(F.col("last_over"), F.lit(0)))
    return (pairs.filter(F.col("load_id") >= start)
            .select(F.col("from_load").alias("load_id"), F.col("partition_value").alias(vt.key)).distinct())


def visible_loads(spark: SparkSession, vt: VersionedTable, load_id: int) -> DataFrame:
    """The ``(load_id, partition value)`` folders that make up the state after ``load_id``."""
    log = load_log(spark, vt)
    if log is None:
        raise ValueError("the table has no loads")
    return _visible(vt, log.filter(F.col("load_id") <= load_id))


def read_as_of(spark: SparkSession, vt: VersionedTable, load_id: int,
               schema: T.StructType | None = None) -> DataFrame:
    """The table's rows as they stood right after load ``load_id``.

    Reads the history only; the current table is not touched. When every
    load so far was empty there is no history to read: the result is then no
    rows of ``schema`` (or of the current table's columns).
    """
    pairs = visible_loads(spark, vt, load_id)
    history = sink.try_read(spark, vt.history_path)
    if history is None:
        if schema is not None:
            return spark.createDataFrame([], schema)
        if spark.catalog.tableExists(vt.table.name):
            return spark.table(vt.table.name).limit(0)
        raise ValueError("no rows were ever loaded, and no schema was given")
    p = pairs.select(F.col("load_id").alias("__load"), F.col(vt.key).alias("__value"))
    cond = (history["load_id"] == p["__load"]) & history[vt.key].eqNullSafe(p["__value"])
    # One pair per load and partition value: broadcast after checking its size,
    # and the join prunes the history's partition folders.
    rows = history.join(broadcast_if_small(p), cond, "left_semi")
    data_cols = [c for c in history.columns if c != "load_id"]
    return rows.select(*data_cols)


def restore_load(spark: SparkSession, vt: VersionedTable, load_id: int) -> int:
    """Make the table equal its state after ``load_id`` again; logged as a new load, without writing any rows."""
    upto = load_log(spark, vt)
    if upto is None:
        raise ValueError("the table has no loads")
    rows = upto.select("from_load", "partition_value", "rows").distinct()
    shown = visible_loads(spark, vt, load_id).select(F.col("load_id").alias("__load"), F.col(vt.key).alias("__value"))
    held = rows.join(shown, (F.col("from_load") == F.col("__load")) & F.col("partition_value").eqNullSafe(F.col("__value")), "left_semi")
    new_id = next_load_id(spark, vt)
    _finish(spark, vt, new_id, "restore", held.where("rows > 0"), spark.table(vt.table.name).schema)
    return new_id

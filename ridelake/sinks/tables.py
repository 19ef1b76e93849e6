"""Partitioned Parquet tables in the session catalog.

Every table has an explicit folder, so its data outlives the catalog entry:
a new session that finds the folder but no entry registers it again
(``register``) before choosing how to write. Data is written to the folder
with the DataFrame writer and the catalog is then synchronised, which keeps
the partition-overwrite mode a per-write option instead of a session
setting that other jobs would see.

There are no transactions: a failed write can leave a partial folder, and
one writer per table is assumed (see ``ridelake.sinks.history`` for the
load log that makes earlier states readable).
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


# Size the load jobs aim for, per data file.
TARGET_FILE_BYTES = 128 * 1024 * 1024
# Pass as ``target_bytes`` to write rows as they are partitioned, with no
# shuffle: for input already laid out in files of the right size.
KEEP_FILES = -1
_ADVISORY = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
# Bytes that rows take in a shuffle for each byte they take in a Parquet file.
SHUFFLED_BYTES = 2.0
# About how many bytes a value takes, before the columns' encodings halve it.
_COMPRESSED = {"string": 16, "binary": 64, "integer": 4, "date": 4, "boolean": 1}


@dataclass(frozen=True)
class TableRef:
    """A catalog table and the folder that holds its data."""

    name: str
    path: str
    partition_by: tuple[str, ...] = field(default=("request_date",))

    @property
    def database(self) -> str | None:
        return self.name.rsplit(".", 1)[0] if "." in self.name else None


_NO_DATA = ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND")


def try_read(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet folder, or None when it is missing or holds no data files.

    Opening the folder only lists it and reads a footer; no job runs.
    """
    try:
        return spark.read.parquet(path)
    except AnalysisException as err:
        if any(code in str(err) for code in _NO_DATA):
            return None
        raise


def folder_has_data(spark: SparkSession, path: str) -> bool:
    """True when ``path`` holds Parquet data files."""
    return try_read(spark, path) is not None


def table_exists(spark: SparkSession, table: TableRef) -> bool:
    """Whether the table has data, registering its folder in the catalog if needed."""
    if spark.catalog.tableExists(table.name):
        return True
    if folder_has_data(spark, table.path):
        register(spark, table)
        return True
    return False


def register(spark: SparkSession, table: TableRef) -> None:
    """Make the catalog entry match the folder: create it if missing, find new
    partitions, forget those that are gone, and drop cached file listings. A folder without data files
    (an empty load) is not registered; ``read_table`` then gives no rows."""
    if table.database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": table.database})
    if not spark.catalog.tableExists(table.name):
        if not folder_has_data(spark, table.path):
            return
        spark.catalog.createTable(table.name, path=table.path, source="parquet")
    if table.partition_by:
        spark.sql(f"MSCK REPAIR TABLE {table.name} SYNC PARTITIONS")
    spark.catalog.refreshTable(table.name)


def declare(spark: SparkSession, table: TableRef, schema: T.StructType) -> None:
    """Create the catalog entry of a table that may not have any rows yet."""
    if table.database:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:db)", args={"db": table.database})
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema)
    parts = f" PARTITIONED BY ({', '.join(table.partition_by)})" if table.partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table.name} ({columns}) USING parquet{parts} LOCATION '{table.path}'")


def data_folder(spark: SparkSession, table: TableRef) -> str:
    """Where the table's rows are now: a merge moves them away from ``table.path``."""
    if not spark.catalog.tableExists(table.name):
        return table.path
    return spark.sql(f"DESCRIBE TABLE EXTENDED {table.name}").where("col_name = 'Location'").first()["data_type"]


def named_table(spark: SparkSession, database: str, name: str, partition_by: tuple[str, ...] = ("request_date",)) -> TableRef:
    """The table of that name where the catalog has it, or else where the database keeps its tables."""
    full = f"{database}.{name}"
    if spark.catalog.tableExists(full):
        path = data_folder(spark, TableRef(full, ""))
    elif spark.catalog.databaseExists(database):
        path = f"{spark.catalog.getDatabase(database).locationUri.rstrip('/')}/{name}"
    else:
        path = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/{database}.db/{name}"
    return TableRef(full, path, partition_by)


def read_table(spark: SparkSession, table: TableRef, schema: T.StructType) -> DataFrame:
    """The table by name, or no rows of ``schema`` when nothing was ever loaded."""
    if spark.catalog.tableExists(table.name) or table_exists(spark, table):
        return spark.table(table.name)
    return spark.createDataFrame([], schema)


def read_folder(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A Parquet folder (partition columns from folder names), or no rows of
    ``schema`` when the folder holds no data files."""
    found = try_read(spark, path)
    return found if found is not None else spark.createDataFrame([], schema)


def write_files(df: DataFrame, path: str, mode: str, partition_by: tuple[str, ...], target_bytes: int | None = TARGET_FILE_BYTES,
                bytes_per_row: float | None = None, **options: str) -> None:
    """Write ``df`` to a folder in data files of about ``target_bytes``.

    Spark rebalances the rows by partition value while it shuffles them: it knows the
    size of every part by then, cuts those of a busy date and joins small ones. So
    nothing is counted or listed beforehand. ``bytes_per_row`` also limits the rows of
    a file, for when one task has more of a date than can be cut; without it the
    columns' types give a rough upper limit. ``KEEP_FILES`` writes the rows as they
    are, and no ``target_bytes`` leaves the size to the session.
    """
    spark, sized = df.sparkSession, bool(target_bytes and target_bytes != KEEP_FILES and partition_by)
    if target_bytes != KEEP_FILES and partition_by:
        df = df.hint("rebalance", *partition_by)
    if sized:
        width = bytes_per_row or sum(_COMPRESSED.get(f.dataType.typeName(), 8) for f in df.schema) / 2
        options["maxRecordsPerFile"] = str(max(1, int(target_bytes / width)))
    writer = df.write.mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    before = spark.conf.get(_ADVISORY, None)
    if sized:
        spark.conf.set(_ADVISORY, str(int(target_bytes * SHUFFLED_BYTES)))
    try:
        writer.parquet(path)
    finally:
        if sized and before is None:
            spark.conf.unset(_ADVISORY)
        elif sized:
            spark.conf.set(_ADVISORY, before)


def create_or_replace(df: DataFrame, table: TableRef, target_bytes: int | None = TARGET_FILE_BYTES,
                  bytes_per_row: float | None = None) -> None:
    """Replace the whole table (every partition) with ``df``."""
    spark = df.sparkSession
    write_files(df, data_folder(spark, table), "overwrite", table.partition_by, target_bytes, bytes_per_row)
    register(spark, table)


def overwrite_partitions(df: DataFrame, table: TableRef, target_bytes: int | None = TARGET_FILE_BYTES,
                               bytes_per_row: float | None = None) -> None:
    """Replace only the partitions present in ``df``; other partitions stay.

    A batch must therefore hold whole partitions (every row of each date it touches).
    """
    spark = df.sparkSession
    write_files(df, data_folder(spark, table), "overwrite", table.partition_by, target_bytes, bytes_per_row,
                partitionOverwriteMode="dynamic")
    register(spark, table)


def append_table(df: DataFrame, table: TableRef, target_bytes: int | None = TARGET_FILE_BYTES,
                 bytes_per_row: float | None = None) -> None:
    """Add the rows of ``df``; existing rows are never touched or deduplicated."""
    spark = df.sparkSession
    write_files(df, data_folder(spark, table), "append", table.partition_by, target_bytes, bytes_per_row)
    register(spark, table)


def create_or_overwrite(df: DataFrame, table: TableRef, **kw) -> str:
    """Create the table from ``df`` when it does not exist, otherwise overwrite
    the partitions ``df`` holds. Returns the mode used."""
    if table_exists(df.sparkSession, table):
        overwrite_partitions(df, table, **kw)
        return "overwrite"
    create_or_replace(df, table, **kw)
    return "replace"


def merge_records(delivery: DataFrame, table: TableRef, key: str) -> None:
    """Bring an unpartitioned table up to date: records of ``delivery`` replace those
    with the same ``key``, new ones are added, all others stay.

    The merged rows are written to a new folder beside ``table.path``, and only then
    does the table point there. So a merge that fails leaves the table as it was and
    can be run again, and merging a delivery twice changes nothing more. Earlier
    folders stay for readers that still use them. Rows of the delivery that share a
    key are copies and count once.
    """
    spark = delivery.sparkSession
    current = spark.table(table.name)
    fresh = delivery.select(*current.columns).dropDuplicates([key])
    kept = current.join(fresh.select(key), key, "left_anti").select(*current.columns)
    folder = f"{table.path.rstrip('/')}-merged-{uuid.uuid4().hex}"
    kept.unionByName(fresh).write.parquet(folder)
    spark.sql(f"ALTER TABLE {table.name} SET LOCATION '{folder}'")
    spark.catalog.refreshTable(table.name)


def files_per_partition(spark: SparkSession, table: TableRef) -> DataFrame:
    """Data files of a table per partition folder: count and sizes in bytes."""
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", "*.parquet").load(data_folder(spark, table)).select("path", "length"))
    folder = F.regexp_extract("path", r"/([^/=]+=[^/]+)/[^/]+$", 1)
    return (files.groupBy(folder.alias("partition"))
            .agg(F.count(F.lit(1)).alias("files"), F.sum("length").alias("bytes"),
                 F.min("length").alias("min_file_bytes"), F.max("length").alias("max_file_bytes")))


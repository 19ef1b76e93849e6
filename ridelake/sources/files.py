"""File and table sources.

Every reader returns a lazy DataFrame; nothing is read until an action, and
filters and column choices made later are pushed into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# CSV dialect the passenger lists use: a header line, commas, fields quoted
# with " when they hold a comma or quote, a quote inside a field doubled, and
# white space inside fields kept as it is.
CSV_OPTIONS = {"header": "true", "sep": ",", "quote": '"', "escape": '"', "multiLine": "false",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def table_path(base_dir: str, name: str) -> str:
    """Location of one input table below a folder of Parquet tables."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """One Parquet file or folder, with the schema stored in its footers."""
    return spark.read.parquet(path)


def scan_table_file(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """A named input table below ``base_dir``."""
    return scan_parquet(spark, table_path(base_dir, name))


def scan_parquet_glob(spark: SparkSession, folder: str, glob: str = "*.parquet",
                      recursive: bool = False) -> DataFrame:
    """All Parquet files in ``folder`` whose names match ``glob``, as one table.

    The glob filters file names only, so partition discovery and the stored
    schema work as for a plain folder. Works for any Hadoop file system URI
    (``s3a://``, ``hdfs://``, ``file:``).
    """
    reader = spark.read.option("pathGlobFilter", glob)
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    return reader.parquet(folder)


def scan_csv(spark: SparkSession, path: str) -> DataFrame:
    """CSV with a header line; every column is text, an empty field is null."""
    return spark.read.options(**CSV_OPTIONS).csv(path)


def scan_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """CSV with column types inferred from the values.

    Inference reads the data once more; prefer ``scan_csv_typed`` for large
    or recurring inputs.
    """
    return spark.read.options(**CSV_OPTIONS).option("inferSchema", "true").csv(path)


def scan_csv_typed(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """CSV with a declared schema; a field that does not parse becomes null."""
    return (spark.read.options(**CSV_OPTIONS).option("mode", "PERMISSIVE")
            .schema(schema).csv(path))


def scan_table(spark: SparkSession, name: str) -> DataFrame:
    """A catalog table by its (qualified) name."""
    return spark.table(name)


def scan_binary_files(spark: SparkSession, root: str, glob: str = "*.pdf") -> DataFrame:
    """One row per file below ``root`` whose name matches ``glob``.

    Subfolders are searched. The match is case-sensitive, and empty files
    are skipped by the reader. Columns: path, modificationTime, length,
    content. Select away ``content`` when only the listing is needed: the
    bytes are then never read.
    """
    return (spark.read.format("binaryFile")
            .option("pathGlobFilter", glob)
            .option("recursiveFileLookup", "true")
            .load(root))


def file_inventory(spark: SparkSession, root: str, glob: str = "*.pdf") -> DataFrame:
    """Path relative to ``root``, size and modification time of each matching file."""
    files = scan_binary_files(spark, root, glob)
    return files.select(relative_path(F.col("path"), root).alias("rel_path"),
                        "length", "modificationTime")


def relative_path(path_col, root: str):
    """``path_col`` (a full file URI) relative to ``root``, with "/" separators."""
    root_path = root.rstrip("/")
    if "://" in root_path:
        root_path = root_path.split("://", 1)[1]
    elif root_path.startswith("file:"):
        root_path = root_path[len("file:"):]
    # Strip the scheme and authority, then everything up to and including root.
    bare = F.regexp_replace(path_col, r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "")
    prefix = "/" + root_path.lstrip("/") + "/"
    return F.when(F.startswith(bare, F.lit(prefix)),
                  F.substring(bare, len(prefix) + 1, 1 << 30)).otherwise(bare)


def from_records(spark: SparkSession, records, schema) -> DataFrame:
    """A small lookup table from records, column lists or rows."""
    return spark.createDataFrame(records, schema)

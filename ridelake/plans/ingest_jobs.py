"""Ingestion: trip files by glob, passenger lists from CSV, raw request times
given as text, deliveries with older file layouts, and document folders.

These jobs take their input location (or an input DataFrame) as an argument,
so they run unchanged on any file system Spark can read.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.functions.time import parse_timestamp
from ridelake.operators.documents import extract_text, text_dumps
from ridelake.operators.relational import concat_rows
from ridelake.schemas import PASSENGER_SCHEMA, RAW_TRIP_COLUMNS
from ridelake.sources import files as src

# The two text layouts request times arrive in.
YMD_LAYOUT = "yyyy-MM-dd HH:mm:ss"
DMY_LAYOUT = "dd/MM/yyyy HH:mm"


def parse_request_times(texts: DataFrame, ymd_col: str = "ymd_text", dmy_col: str = "dmy_text") -> DataFrame:
    """Parse request times given as text in both layouts; text that does not
    parse becomes null instead of failing the job."""
    return texts.select("trip_id", parse_timestamp(F.col(ymd_col), YMD_LAYOUT).alias("ymd_ts"),
                        parse_timestamp(F.col(dmy_col), DMY_LAYOUT).alias("dmy_ts"))


def stack_deliveries(current: DataFrame, *older: DataFrame) -> DataFrame:
    """Stack trip deliveries by column name in the current layout; columns an
    older layout lacks are null, and every row is kept."""
    return concat_rows(current, *older).select(*RAW_TRIP_COLUMNS)


def read_trip_folder(spark: SparkSession, folder: str, glob: str = "*.parquet") -> DataFrame:
    """All raw trip files in ``folder`` matching ``glob``, with their stored schema."""
    return src.scan_parquet_glob(spark, folder, glob)


def read_passengers(spark: SparkSession, path: str, types: str = "text") -> DataFrame:
    """The passenger list from CSV: ``text`` (every column a string),
    ``inferred`` (types from the values) or ``declared`` (the known schema;
    unparsable fields become null)."""
    if types == "text":
        return src.scan_csv(spark, path)
    if types == "inferred":
        return src.scan_csv_inferred(spark, path)
    if types == "declared":
        return src.scan_csv_typed(spark, path, PASSENGER_SCHEMA)
    raise ValueError(f"unknown types {types!r}")


def document_inventory(spark: SparkSession, root: str, glob: str = "*.pdf") -> DataFrame:
    """Path relative to ``root``, size and modification time of each matching
    file below ``root``; the file contents are never read."""
    return src.file_inventory(spark, root, glob)


def document_texts(spark: SparkSession, root: str, glob: str = "*.pdf",
                   page_extractor: Callable[[bytes], list[str]] | None = None) -> DataFrame:
    """Text of every matching file below ``root``, pages joined by a blank line;
    a file that cannot be read gives null text and its error. Files are text
    dumps unless ``page_extractor`` turns their bytes into pages."""
    files = src.scan_binary_files(spark, root, glob).withColumn(
        "path", src.relative_path(F.col("path"), root))
    texts = extract_text(files, page_extractor) if page_extractor else text_dumps(files)
    return texts.withColumnRenamed("path", "rel_path")

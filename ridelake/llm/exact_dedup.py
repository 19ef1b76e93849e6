"""Exact deduplication against a persistent index of text digests.

The index is a catalog table with one row per distinct text, bucketed and
sorted by digest. A new delivery is reduced to one row per digest, compared
with the index by a sort-merge anti-join, and what is new is appended. A
delivery that is sent again changes nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.storage import saved

WHITE_SPACE = " \t\n\x0b\f\r"


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without its white space; null counts as empty."""
    return F.sha2(F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, ""), 256)


def create_index(spark: SparkSession, table: str, buckets: int | None = None, path: str | None = None) -> None:
    """Create the index table, or register the one that ``path`` already holds.

    ``buckets`` is fixed for the table's life; it defaults to the session's
    number of shuffle partitions.
    """
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    place = f" LOCATION '{path}'" if path else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (digest BINARY, keep_id BIGINT) USING parquet "
              f"CLUSTERED BY (digest) SORTED BY (digest) INTO {buckets} BUCKETS{place}")


def deduplicate(docs: DataFrame, index: str) -> DataFrame:
    """Which text stands for each document of a delivery, after adding it to ``index``.

    Texts are equal when they are after removing white space. Of equal texts
    in one delivery the longest stays, then the smallest ``doc_id``; a text
    that the index held before stays the one it holds. Null and empty texts
    are equal. Returns ``doc_id, keep_id, group_size`` (equal rows in this
    delivery), ``kept, text_sha256`` for every row; other columns are ignored.
    An empty delivery gives an empty result.
    """
    spark = docs.sparkSession
    rows = saved(docs.select("doc_id", F.unhex(text_digest(F.col("text"))).alias("digest"),
                             F.length(F.coalesce("text", F.lit(""))).alias("length")), "digests")
    best = F.max(F.struct("length", (-F.col("doc_id")).alias("id")))
    groups = saved(rows.groupBy("digest").agg((-best["id"]).alias("keep_id"), F.count("*").alias("group_size")),
                   "digest_groups")
    new = groups.join(spark.table(index).hint("merge"), "digest", "left_anti")
    new.select("digest", "keep_id").write.insertInto(index)
    # Written out, so that the join below can split a digest that very many rows share.
    standing = saved(groups.select("digest", "group_size").join(spark.table(index).hint("merge"), "digest"),
                     "standing_digests")
    return rows.join(standing, "digest").select(
        "doc_id", "keep_id", "group_size", (F.col("doc_id") == F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))

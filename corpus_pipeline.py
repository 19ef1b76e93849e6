"""From raw documents to packed training sequences.

Every stage takes the documents that the one before it kept, and its own result
is written as Parquet before the next one reads it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.exact_dedup import create_index, deduplicate, text_digest
from ridelake.llm.jobs import default_tokenizer
from ridelake.llm.language import UNKNOWN, has_letters, identify_languages
from ridelake.llm.mixing import mix_sources
from ridelake.llm.packing import pack_documents
from ridelake.llm.similar_texts import group_similar
from ridelake.llm.storage import saved


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, made longer until no column of ``docs`` has it."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def _keep(docs: DataFrame, chosen: DataFrame, how: str = "left_semi") -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is chosen (or isn't, with ``left_anti``)."""
    name = _unused(docs, "chosen_id")
    return docs.join(chosen.select(F.col("doc_id").alias(name)), F.col("doc_id").eqNullSafe(F.col(name)), how)


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which no language can be recognised.

    Without labels to learn from, every document that has letters stays.
    """
    # A text with letters scores 0 only if there was nothing to learn from.
    known = identify_languages(docs).where((F.col("lang_pred") != UNKNOWN) | (F.col("score") == 0))
    return _keep(docs.where(has_letters(F.col("text"))), known)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of the documents that are equal but for white space, and one row of each."""
    index = f"pipeline_digests_{uuid.uuid4().hex}"
    create_index(spark, index)
    found = saved(deduplicate(docs, index).where("kept"), "kept_texts")
    kept = _keep(docs, found)
    repeated = found.groupBy("doc_id", "text_sha256").count().where("count > 1")
    if repeated.isEmpty():
        return kept
    digest = _unused(docs, "digest")
    once = _keep(kept, repeated).withColumn(digest, text_digest(F.col("text"))).dropDuplicates(["doc_id", digest]).drop(digest)
    return _keep(kept, repeated, "left_anti").unionByName(once)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares most of its five-word runs."""
    return _keep(docs, group_similar(docs).where(F.col("component_id").eqNullSafe(F.col("doc_id"))))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as its source's share of the mix asks for."""
    mixed_id, turns, turn = (_unused(docs, name) for name in ("mixed_id", "turns", "turn"))
    copies = mix_sources(docs).where("copies > 0").select(F.col("doc_id").alias(mixed_id), F.sequence(F.lit(1), "copies").alias(turns))
    return docs.join(copies, F.col("doc_id").eqNullSafe(F.col(mixed_id))).select(
        *[docs[c] for c in docs.columns], F.explode(turns).alias(turn)).drop(turn)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give every piece of every document its place in a training sequence."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("language", keep_known_languages),
    ("exact copies", drop_copies),
    ("near copies", drop_near_copies),
    ("mix", mix),
    ("pack", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a corpus folder."""
    docs = spark.read.parquet(f"{sf_dir.rstrip('/')}/documents.parquet")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs

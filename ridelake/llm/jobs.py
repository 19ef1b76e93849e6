"""Jobs over a corpus folder: each takes a session and a folder with one Parquet
file (or folder) per table, and returns its whole result."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelake.llm.byte_bpe import decode_ids, encode_texts
from ridelake.llm.exact_dedup import create_index, deduplicate
from ridelake.llm.filter_audit import audit_filters
from ridelake.llm.fuzzy_passages import fuzzy_passages
from ridelake.llm.language import identify_languages
from ridelake.llm.mixing import mix_sources
from ridelake.llm.packing import pack_documents
from ridelake.llm.repeated_passages import repeated_passages
from ridelake.llm.similar_texts import group_similar
from ridelake.llm.topk import nearest_vectors
from ridelake.llm.url_rules import ALLOW, BLOCK, UrlRule, judge_urls
from ridelake.llm.warc import archive_pages

URL_RULES = [UrlRule("org/", ALLOW), UrlRule("example.org/es/", BLOCK), UrlRule("example.org/en/1", BLOCK),
             UrlRule("com/fr/", ALLOW), UrlRule("com/de/", BLOCK)]


def _table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def default_tokenizer() -> str:
    """The byte-level BPE file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def merge_ranks() -> str:
    """The ranks of the byte-level BPE for many languages in the same folder."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def similar_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return group_similar(_table(spark, base_dir, "documents"), width=3, percent=90)


def changed_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents have, changed or not."""
    return fuzzy_passages(_table(spark, base_dir, "documents"))


def copied_passages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Passages of 50 words or more that several documents have word for word."""
    return repeated_passages(_table(spark, base_dir, "documents"))


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every page as read back from normalised WARC archives, equal payloads stored once."""
    return archive_pages(spark, _table(spark, base_dir, "pages"))


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which of the documents with equal text stays, after filing all texts in a new digest index."""
    index = f"text_digests_{uuid.uuid4().hex}"
    create_index(spark, index)
    return deduplicate(_table(spark, base_dir, "documents"), index)


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    return identify_languages(_table(spark, base_dir, "documents"))


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether the crawl's URL rules allow or block each page."""
    return judge_urls(_table(spark, base_dir, "pages"), URL_RULES)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The place of every document in training sequences of 1024 tokens."""
    return pack_documents(_table(spark, base_dir, "documents"), default_tokenizer())


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten nearest vectors of every hundredth embedding."""
    return nearest_vectors(_table(spark, base_dir, "embeddings"))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words a mix of one and a half times the corpus takes of each document."""
    return mix_sources(_table(spark, base_dir, "documents"))


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number and digest of every document's token ids, and the digest of the text they decode to."""
    ranks = merge_ranks()
    texts = decode_ids(encode_texts(_table(spark, base_dir, "documents"), ranks), ranks)
    return texts.select("doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def filter_interactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """What each quality filter removes from each source, in every order of the filters."""
    return audit_filters(_table(spark, base_dir, "documents"), _table(spark, base_dir, "labels"))

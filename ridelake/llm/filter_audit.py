"""What each filter of a cleaning chain removes, in every order the filters could run.

Each document becomes a set of bits, one for every filter it fails. Filters on
the text alone are expressions; that a document copies an earlier one is found
by a self-join. After that only the number of documents with each combination
of bits matters, and all orders are answered from those counts.
"""

from __future__ import annotations

import json
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.storage import saved
from ridelake.operators.broadcasting import broadcast_if_small

WHITE_SPACE = r"[\x20\x09-\x0D]+"
COPY = "E"
STEP = "filter_order string, step int, own int, before int"


def quality_filters(least_words: int = 200, least_distinct: int = 50, most_capitals: int = 2,
                    symbols: str = r"[#$%&*|]") -> dict[str, Column]:
    """When a ``text`` fails each filter: too few words, too many repeated words
    (``least_distinct`` percent must be distinct), too many capitals A-Z (over
    ``most_capitals`` percent of its characters), any of the ``symbols``."""
    text = F.col("text")
    words = F.array_remove(F.split(text, WHITE_SPACE), "")
    return {
        "A": F.size(words) < least_words,
        "B": F.size(F.array_distinct(words)) * 100 < F.size(words) * least_distinct,
        "C": F.regexp_count(text, F.lit("[A-Z]")) * 100 > F.length(text) * most_capitals,
        "D": text.rlike(symbols),
    }


def copies_of_earlier(docs: DataFrame, rows: DataFrame) -> DataFrame:
    """The rows of ``rows`` whose text a document with a smaller ``doc_id`` has too.

    ``rows`` has the ``doc_id`` and text ``digest`` of all ``docs``. Only texts whose
    digest occurs twice are read again, and a document is compared with the first
    holder of its text, so the work doesn't grow with the square of a group.
    """
    groups = (rows.groupBy("digest").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
              .where("first_id < last_id").select(F.col("digest").alias("shared"), "first_id"))
    texts = docs.join(broadcast_if_small(groups), F.col("digest") == F.col("shared"))
    first = texts.where("doc_id = first_id").select(
        F.col("digest").alias("first_digest"), F.col("text").alias("first_text"), F.col("doc_id").alias("earlier_id"))
    return texts.where("doc_id > first_id").join(
        first, (F.col("digest") == F.col("first_digest")) & (F.col("text") == F.col("first_text")) & (F.col("earlier_id") < F.col("doc_id")),
        "left_semi")


def chain_steps(filters: list[str]) -> list[dict]:
    """Every step of every order: the bit of its filter and those of the filters before it."""
    bit = {name: 1 << i for i, name in enumerate(filters)}
    return [{"filter_order": "".join(order), "step": k + 1, "own": bit[name], "before": sum(bit[x] for x in order[:k])}
            for order in permutations(filters) for k, name in enumerate(order)]


def audit_filters(docs: DataFrame, labels: DataFrame, filters: dict[str, Column] | None = None) -> DataFrame:
    """What every filter removes in every order, for each ``source``.

    ``filters`` says by letter when a text fails (``quality_filters`` by default); the
    filter ``E``, failed by copies of a text with a smaller ``doc_id``, comes on top.
    The result has a row for each order and step, so a handful of filters is meant.

    Returns ``part`` (the source; null and empty are one), ``filter_order``, ``step``
    and the number of documents ``kept`` after the step, ``removed`` by it, ``redundant``
    (fail its filter, but were removed before), ``unique_fails`` (fail no other filter),
    ``good_lost`` and ``toxic_lost`` (removed ones labelled so), and ``shapley`` (what
    the filter removes, summed over all orders).

    A null text counts as empty. Rows that repeat a ``doc_id`` count one by one and are
    not copies of each other; a null ``doc_id`` is no copy. A document has a label if
    any of its label rows says so. No documents give no rows.
    """
    filters = filters or quality_filters()
    names = [*filters, COPY]
    docs = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), F.coalesce("text", F.lit("")).alias("text"))
    docs = docs.withColumn("digest", F.unhex(F.sha2("text", 256)))
    fails = sum((F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(filters.values())), F.lit(0))
    rows = saved(docs.select("doc_id", "part", "digest", fails.alias("fails")), "failed_filters")
    copies = copies_of_earlier(docs, rows).select("doc_id", "part", "digest", F.lit(1 << len(filters)).alias("fails"), F.lit(0).alias("rows"))
    fates = (rows.withColumn("rows", F.lit(1)).unionByName(copies)
             .groupBy("doc_id", "part", "digest").agg(F.bit_or("fails").alias("fails"), F.sum("rows").alias("rows")))
    known = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(
        F.max(F.when(F.col("quality") == 1, 1).otherwise(0)).alias("good"), F.max(F.when(F.col("toxic") == 1, 1).otherwise(0)).alias("toxic"))
    combinations = (fates.join(known, F.col("doc_id") == F.col("labelled_id"), "left").groupBy("part", "fails").agg(
        F.sum("rows").alias("rows"), F.sum(F.col("rows") * F.coalesce("good", F.lit(0))).alias("good"),
        F.sum(F.col("rows") * F.coalesce("toxic", F.lit(0))).alias("toxic")))
    combinations = saved(combinations, "filter_combinations")

    steps = F.from_json(F.lit(json.dumps(chain_steps(names))), f"array<struct<{STEP.replace(' ', ':').replace(',:', ',')}>>")
    fails, own, before = (F.col(c) for c in ("fails", "own", "before"))
    failed, gone = fails.bitwiseAND(own) != 0, fails.bitwiseAND(before) != 0
    total = lambda what, value="rows": F.sum(F.when(what, F.col(value)).otherwise(0))
    audit = combinations.select("*", F.inline(steps)).groupBy("part", "filter_order", "step", "own").agg(
        total(~failed & ~gone).alias("kept"), total(failed & ~gone).alias("removed"), total(failed & gone).alias("redundant"),
        total(fails == own).alias("unique_fails"), total(failed & ~gone, "good").alias("good_lost"),
        total(failed & ~gone, "toxic").alias("toxic_lost"))
    shares = audit.groupBy(F.col("part").alias("of_part"), F.col("own").alias("of_own")).agg(F.sum("removed").alias("shapley"))
    return audit.join(shares, (F.col("part") == F.col("of_part")) & (F.col("own") == F.col("of_own"))).drop("own", "of_part", "of_own")

"""Full-text search: the documents that match a phrase best, by BM25."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.operators.windows import top_n_per_group

SATURATION, LENGTH_SHARE = 1.2, 0.75  # how soon repeats stop counting; how much long documents lose


def terms(text: Column) -> Column:
    """The longest runs of letters and digits, lower-cased."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"([\p{L}\p{Nd}]+)"), F.lit(1))


def best_matches(texts: DataFrame, phrases: list[str], name: str = "rel_path", n: int = 10) -> DataFrame:
    """``phrase, place, name, score``: the ``n`` texts with the highest score for each phrase.

    ``texts`` has the columns ``name`` and ``text``. Texts without any term don't
    count; equal scores are ordered by ``name``. Only the phrases' own terms leave
    the tasks that read the texts.
    """
    spark = texts.sparkSession
    documents = texts.select(name, terms(F.col("text")).alias("terms")).where(F.size("terms") > 0)
    wanted = (spark.createDataFrame([(p,) for p in phrases], "phrase string").distinct()
              .select("phrase", F.explode(F.array_distinct(terms(F.col("phrase")))).alias("term")))
    held = (documents.select(name, F.size("terms").alias("length"), F.explode("terms").alias("term"))
            .join(F.broadcast(wanted), "term").groupBy("phrase", "term", name, "length").agg(F.count("*").alias("uses")))
    spread = held.groupBy("phrase", "term").agg(F.count("*").alias("holding"))  # as many rows as the phrases have terms
    every = documents.agg(F.struct(F.count("*").alias("n"), F.avg(F.size("terms")).alias("length"))).scalar()

    rarity = F.log(1 + (every["n"] - F.col("holding") + 0.5) / (F.col("holding") + 0.5))
    penalty = SATURATION * (1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / every["length"])
    part = rarity * (SATURATION + 1) * F.col("uses") / (F.col("uses") + penalty)
    # Added up in the order of the terms, so that equal documents get equal scores.
    parts = F.array_sort(F.collect_list(F.struct("term", "part")))
    scores = (held.join(F.broadcast(spread), ["phrase", "term"]).withColumn("part", part)
              .groupBy("phrase", name).agg(parts.alias("parts"))
              .select("phrase", name, F.aggregate("parts", F.lit(0.0), lambda total, p: total + p["part"]).alias("score")))
    return top_n_per_group(scores, ["phrase"], [F.desc("score"), F.asc(name)], n).select("phrase", "place", name, "score")

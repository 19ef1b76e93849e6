"""Exact nearest vectors by inner product, skipping blocks that cannot matter.

Vectors are laid out in blocks of neighbouring ranges, each with the largest
and smallest value of every component. For a query these give a bound on the
score of any vector in a block. Blocks are scored in order of their bounds,
until the next bound falls below the query's k-th best score so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.storage import saved

BLOCK, SHARD, QUERIES = 256, 8192, 1024


def whole_components(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id`` and the components times ``scale``, rounded down; incomplete vectors are left out."""
    value = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return vectors.where(F.col("embedding").isNotNull() & usable).select("vec_id", value.alias("v"))


def _packed(rows: DataFrame, size: int, name: str) -> DataFrame:
    """Rows of up to ``size`` vectors, as two binary columns."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def row(ids, vectors):
            width = max(map(len, vectors))
            return [np.array(ids, np.int64).tobytes(),
                    np.array([[*v, *[0] * (width - len(v))] for v in vectors], np.int64).tobytes(), len(ids)]

        ids, vectors = [], []
        for batch in batches:
            ids += batch["vec_id"].to_pylist()
            vectors += batch["v"].to_pylist()
            while len(ids) >= size:
                yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row(ids[:size], vectors[:size])], ["ids", "vectors", "n"])
                ids, vectors = ids[size:], vectors[size:]
        if ids:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in row(ids, vectors)], ["ids", "vectors", "n"])

    return saved(rows.mapInArrow(pack, "ids binary, vectors binary, n long"), name)


def search_block_range(q_ids: np.ndarray, q: np.ndarray, ids: np.ndarray, v: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best vectors of one shard for each query, as scores and ids; -1 where there are fewer."""
    width = max(q.shape[1], v.shape[1])
    q, v = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (q, v))
    # Products are exact in floating point while sums stay below 2 ** 53.
    if float(np.abs(q).max(initial=0)) * float(np.abs(v).max(initial=0)) * max(width, 1) < 2.0 ** 53:
        q, v = q.astype(np.float64), v.astype(np.float64)
    cuts = range(0, len(v), BLOCK)
    high, low = (np.array([f(v[c:c + BLOCK], axis=0) for c in cuts]) for f in (np.max, np.min))
    bounds = np.maximum(q, 0) @ high.T + np.minimum(q, 0) @ low.T
    order = np.argsort(-bounds, axis=1, kind="stable")
    least = -(1 << 62)  # below any score, and still has a negative
    scores, found = np.full((len(q), k), least), np.full((len(q), k), -1, np.int64)
    for turn in range(len(high)):
        block = order[:, turn]
        open_ = bounds[np.arange(len(q)), block] >= scores[:, -1]
        if not open_.any():
            break
        for b in np.unique(block[open_]):
            rows = np.flatnonzero(open_ & (block == b))
            own = ids[b * BLOCK:(b + 1) * BLOCK]
            new = (q[rows] @ v[b * BLOCK:(b + 1) * BLOCK].T).astype(np.int64)
            new_ids = np.broadcast_to(own, new.shape)
            itself = q_ids[rows][:, None] == new_ids
            both = np.hstack([scores[rows], np.where(itself, least, new)])
            both_ids = np.hstack([found[rows], np.where(itself, -1, new_ids)])
            best = np.lexsort((both_ids, -both), axis=1)[:, :k]
            scores[rows], found[rows] = np.take_along_axis(both, best, 1), np.take_along_axis(both_ids, best, 1)
    return scores, found


def nearest_vectors(vectors: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` vectors of highest inner product for each vector whose id is divisible by ``every``.

    Components count as ``floor(scale * x)``, which makes scores whole numbers;
    ties go to the smaller ``vec_id``, and a query is never its own neighbour.
    Vectors that are null or hold a null or non-finite component take no part;
    of vectors of different lengths the shorter one counts as filled up with
    zeros. Returns ``query_id, rank, vec_id, score``; fewer vectors than ``k``
    give fewer rows.
    """
    rows = whole_components(vectors, scale)
    # Vectors that point the same way lie in the same blocks, which keeps bounds low.
    lean = F.array_position("v", F.array_max("v")) * 1024 + F.array_position("v", F.array_min("v"))
    ranges = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = _packed(rows.repartitionByRange(ranges, lean, "vec_id").sortWithinPartitions(lean, "vec_id"), SHARD, "vector_shards")
    asked = _packed(rows.where(F.col("vec_id") % every == 0), QUERIES, "query_shards")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                q_ids, ids = (np.frombuffer(r[c], np.int64) for c in ("q_ids", "ids"))
                q, v = (np.frombuffer(r[c], np.int64).reshape(len(x), -1) for c, x in (("q_vectors", q_ids), ("vectors", ids)))
                scores, found = search_block_range(q_ids, q, ids, v, k)
                some = found >= 0
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.broadcast_to(q_ids[:, None], found.shape)[some]), pa.array(found[some]), pa.array(scores[some])],
                    ["query_id", "vec_id", "score"])

    # The stated queries against all rows, both in blocks.
    pairs = shards.drop("n").crossJoin(asked.select(F.col("ids").alias("q_ids"), F.col("vectors").alias("q_vectors")))
    best = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")

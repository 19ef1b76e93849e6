"""Packing documents into token sequences of a fixed length.

Only the number of pieces of each length decides how well they pack, so the
packing is planned on that histogram, which has at most as many rows as a
sequence has tokens. The plan is a configuration linear program (a
configuration is a multiset of lengths that fit one sequence), solved by
multiplicative weights: lengths still badly covered get a higher price, and a
knapsack over the prices gives the next configurations, one for every length
over half a sequence. Rounding down leaves few pieces, which go where they leave
the least room, longest first. Pieces then find their places by their rank among those of
their length.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.storage import saved
from ridelake.llm.tokens import WordTokenizer
from ridelake.llm.words import slices

PIECE_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_pieces(docs: DataFrame, tokenizer: str, capacity: int, end_id: int) -> DataFrame:
    """The pieces of every document: its ids and ``end_id``, cut so that all but the first fill a sequence."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordTokenizer(tokenizer)
        for batch in batches:
            for low, high in slices(batch["text"]):
                ids, bounds = words.encode(batch["text"][low:high])
                rows = []
                for doc, a, b in zip(batch["doc_id"][low:high].to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist()):
                    own = np.append(ids[a:b], end_id).astype("<u4")
                    start, end = 0, (len(own) - 1) % capacity + 1
                    for piece in range(-(-len(own) // capacity)):
                        rows.append((doc, piece, start, end - start, zlib.crc32(own[start:end].tobytes())))
                        start, end = end, end + capacity
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int32(), *[pa.int64()] * 3))],
                    ["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.select("doc_id", "text").mapInArrow(cut, PIECE_SCHEMA)


def best_fillings(prices: np.ndarray, counts: np.ndarray, rooms: np.ndarray) -> np.ndarray:
    """For each of ``rooms``, how many pieces of each length have the greatest total price in it.

    A length is taken at most as often as it occurs.
    """
    most = int(rooms.max())
    best = np.zeros(most + 1)
    taken: list[tuple[int, int, np.ndarray]] = []
    for length in np.flatnonzero(prices[:most + 1])[::-1].tolist():  # of equal prices, the fewest pieces
        left, size = min(int(counts[length]), most // length), 1
        while left > 0:  # pieces of one length in groups of 1, 2, 4 ...
            n = min(size, left)
            if n * length <= most:
                with_it = best.copy()
                with_it[n * length:] = best[:most + 1 - n * length] + n * prices[length]
                taken.append((length, n, with_it > best))
                best = np.maximum(best, with_it)
            left, size = left - n, size * 2
    room, chosen = rooms.copy(), np.zeros((len(rooms), len(prices)), np.int64)
    for length, n, better in reversed(taken):
        has = better[room]
        chosen[has, length] += n
        room[has] -= n * length
    return chosen


def _solve(counts: np.ndarray, capacity: int, rounds: int, step: float) -> list[tuple[float, int, list[int]]]:
    """How often each configuration is used, most used first: times, its piece over half a sequence (or 0), the others."""
    lengths = np.arange(capacity + 1)
    # Each piece over half a sequence has one to itself; the last row is for sequences without such a piece.
    long = np.append(np.flatnonzero(counts[capacity // 2 + 1:]) + capacity // 2 + 1, 0)
    short = np.where(lengths <= capacity // 2, counts, 0)
    some = short > 0
    covered = np.zeros(capacity + 1)
    uses: Counter = Counter()
    for _ in range(rounds if some.any() else 0):
        # A length costs its tokens at first, and less the more it has been used beyond its share.
        prices = np.where(some, lengths * np.exp(-step * (covered - covered[some].min())), 0)
        chosen = best_fillings(prices, short, capacity - long)
        times = counts[long].astype(float)
        rest = (short - times[:-1] @ chosen[:-1]) @ lengths
        times[-1] = max(rest, 0) / max(chosen[-1] @ lengths, 1)
        covered += np.minimum(times @ chosen / np.maximum(short, 1), 5) - 1
        for x, row, n in zip(long.tolist(), chosen, times.tolist()):
            held = np.flatnonzero(row)
            uses[x, tuple(np.repeat(held, row[held])[::-1].tolist())] += n / rounds
    return [(times, x, list(held)) for (x, held), times in uses.most_common() if held]


def _round(solution: list[tuple[float, int, list[int]]], left: np.ndarray) -> list[tuple[int, list[int]]]:
    """Whole numbers of sequences for the solution; their pieces are taken from ``left``."""
    # What rounding takes from one configuration goes to the next with the same long piece.
    owed, plan = np.zeros(len(left)), []
    for times, x, held in solution:
        owed[x] += times
        chosen = Counter([x, *held] if x else held)
        n = min([int(owed[x] + 1e-6), *(int(left[y] // k) for y, k in chosen.items())])
        if n:
            owed[x] -= n
            plan.append((n, [x, *held] if x else held))
            for y, k in chosen.items():
                left[y] -= n * k
    return plan


def best_fit(plan: list[tuple[int, list[int]]], left: np.ndarray, capacity: int) -> list[tuple[int, list[int]]]:
    """Add the pieces ``left``, longest first, each where it leaves the least room; ``plan`` may have none."""
    by_room: list[list[tuple[int, list[int]]]] = [[] for _ in range(capacity + 1)]
    for n, lengths in plan:
        by_room[capacity - sum(lengths)].append((n, lengths))
    for x in np.flatnonzero(left)[::-1].tolist():
        waiting, room = int(left[x]), x
        while waiting and room <= capacity:
            if not by_room[room]:
                room += 1
                continue
            n, lengths = by_room[room].pop()
            fits = min(room // x, -(-waiting // n))  # pieces that each of these sequences takes
            if fits * n > waiting:  # the last of them go to some sequences only
                full, rest = divmod(waiting, fits)
                parts = [(full, fits), (int(rest > 0), rest), (n - full - int(rest > 0), 0)]
            else:
                parts = [(n, fits)]
            for m, k in parts:
                if m:
                    by_room[room - k * x].append((m, lengths + [x] * k))
                    waiting -= m * k
        each = capacity // x
        for m, k in ((waiting // each, each), (int(waiting % each > 0), waiting % each)):
            if m:
                by_room[capacity - k * x].append((m, [x] * k))
    return [group for groups in by_room for group in groups]


def plan_packing(counts: np.ndarray, capacity: int, rounds: int = 100, step: float = 0.05) -> list[tuple[int, list[int]]]:
    """Configurations and how many sequences use each; together they hold every piece once.

    ``counts[l]`` is the number of pieces of length ``l``. A share of the short pieces is
    kept out of the linear program, to fill what rounding leaves. Of two such shares, and
    of keeping back everything, the plan with the fewest sequences is taken. The last
    is plain best fit, so the result never needs more than that.
    """
    lengths, plans = np.arange(capacity + 1), []
    for shorter_than, share in ((0.4, 0.5), (0.5, 0.3), (2, 1)):
        kept_back = np.where(lengths < shorter_than * capacity, np.ceil(counts * share), 0).astype(np.int64)
        left = counts.astype(np.int64) - kept_back
        solved = _round(_solve(np.where(lengths < capacity, left, 0), capacity, rounds, step), left)
        plans.append(best_fit(solved, left + kept_back, capacity))
    return min(plans, key=lambda plan: sum(n for n, _ in plan))


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 1024, end_id: int = 2) -> DataFrame:
    """The place of every piece of every document in sequences of at most ``capacity`` tokens.

    Only documents longer than a sequence are cut. A null or empty text is
    ``end_id`` alone. ``tokenizer`` is a file that executors can read. Returns
    ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``; rows that
    repeat a ``doc_id`` are packed one by one, and an empty table gives no rows.
    """
    spark = docs.sparkSession
    pieces = saved(cut_pieces(docs, tokenizer, capacity, end_id), "pieces")
    # Ranks without gathering a length in one task: count by length and bucket, then number within both.
    key = ["length", "bucket"]
    pieces = pieces.withColumn("bucket", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(4096)))
    cells = pieces.groupBy(*key).count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("bucket")) - F.col("count")
    cells = saved(cells.withColumn("before", before), "piece_counts")
    counts = np.zeros(capacity + 1, np.int64)
    for r in cells.groupBy("length").agg(F.sum("count").alias("n")).collect():  # at most ``capacity`` rows
        counts[r["length"]] = r["n"]

    slots, sequence = [], 0
    taken = np.zeros(capacity + 1, np.int64)
    for n, lengths in plan_packing(counts, capacity):
        offset = 0
        for x in lengths:
            slots.append((int(x), int(taken[x]), sequence, offset))
            taken[x] += n
            offset += x
        sequence += n
    grouped: dict[int, list[list[int]]] = {}
    for x, *slot in slots:
        grouped.setdefault(x, []).append(slot)
    by_length = {x: np.array(own, np.int64).T for x, own in grouped.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch[c].to_numpy() for c in ("length", "rank"))
            out = np.empty((2, len(length)), np.int64)
            for x in np.unique(length).tolist():
                own = np.flatnonzero(length == x)
                first, sequence_id, offset = by_length[x]
                at = np.searchsorted(first, rank[own], "right") - 1
                out[0, own] = sequence_id[at] + rank[own] - first[at]
                out[1, own] = offset[at]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(out[0]), pa.array(out[1])],
                                             [*batch.schema.names[:5], "sequence_id", "offset"])

    number = F.row_number().over(Window.partitionBy(*key).orderBy("doc_id", "piece")) - 1
    ranked = (pieces.withColumn("number", number).join(cells.drop("count"), key)
              .select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("rank")))
    return ranked.mapInArrow(place, PIECE_SCHEMA + ", sequence_id long, offset long")

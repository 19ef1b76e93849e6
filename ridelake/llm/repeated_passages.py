"""Passages that stand word for word in several documents, by sparse suffix arrays.

A passage is made of runs of ``least`` words, and each of these holds a seed: a
content-selected run of 20 words. Suffixes are kept at the seeds that another
document has too. Those of one seed are sorted by the words that follow it, and
once more by the words before it, read backwards. In either order the
suffixes that agree on so many words are neighbours. For every way to split a run
around its seed, those that agree on both sides share the run, so no passage is
hidden by longer copies of its seed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.seeds import PACKED, SEED_TYPES, filed_seeds, pack, runs_of, texts_as_words, unpack
from ridelake.llm.words import mix, shingle_codes

SEED_WORDS = 20
MATCH = "doc_id long, start int, end int, other_id long"
# Suffixes a task packs at a time; each takes about 500 bytes.
PACKED_SUFFIXES = 20_000


def _shared_places(docs: DataFrame, window: int, partitions: int) -> DataFrame:
    """``doc_id`` and the places of its seeds that other documents have too."""

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids, places in unpack(batches, SEED_TYPES):
            order = np.lexsort((ids, keys))
            keys, ids, places = keys[order], ids[order], places[order]
            own, group = runs_of(keys, ids), runs_of(keys)
            last = len(ids) - 1 - runs_of(keys[::-1])[::-1]
            shared = (own != group) | (ids != ids[last])
            yield pa.RecordBatch.from_arrays([pa.array(ids[shared]), pa.array(places[shared])], ["doc_id", "place"])

    found = filed_seeds(docs, SEED_WORDS, window, partitions).mapInArrow(meet, "doc_id long, place int")
    return found.groupBy("doc_id").agg(F.collect_list("place").alias("places"))


def suffixes_at(words: np.ndarray, at: np.ndarray, side: int) -> list[np.ndarray]:
    """The suffixes that begin with the seeds at the places ``at``.

    Returns for each its seed, its place, how many successive places it stands for
    (more than one only within a word said over and over), the ``side`` words before
    the seed, nearest first, and the ``side`` words after it; 0 where the text has none.
    """
    if len(words) < SEED_WORDS + side:
        none = np.empty((0, side), np.uint64)
        return [none[:, 0], np.empty(0, np.int32), np.empty(0, np.int32), none, none]
    seeds = shingle_codes(words, SEED_WORDS)
    at = at[at < len(seeds)]  # the others are places in another text under the same id
    # Of equal seeds in a row only one in SEED_WORDS is filed, and stands for those up to the next.
    begin, end = runs_of(seeds), len(seeds) - runs_of(seeds[::-1])[::-1]
    change = np.zeros(len(seeds) + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, np.minimum(end[at], at + SEED_WORDS), -1)
    place = np.flatnonzero(np.cumsum(change)[:-1])
    plain = (place - side >= begin[place]) & (place + side < end[place])
    new = np.ones(len(place), bool)
    new[1:] = ~(plain[1:] & plain[:-1] & (np.diff(place) == 1))
    copies = np.diff(np.append(np.flatnonzero(new), len(place)))
    place = place[new]
    edge = np.zeros(side, np.uint64)
    around = np.lib.stride_tricks.sliding_window_view(np.concatenate([edge, words, edge]), side)
    return [seeds[place], place.astype(np.int32), copies.astype(np.int32), around[place][:, ::-1], around[place + side + SEED_WORDS]]


def _filed_suffixes(docs: DataFrame, places: DataFrame, side: int, partitions: int) -> DataFrame:
    """Packed rows of the suffixes at shared seeds with their ``doc_id``, dealt out by seed."""

    def packed(found: list[list[np.ndarray]]) -> pa.RecordBatch:
        columns = [np.concatenate(c) for c in zip(*found)]
        return pack((columns[0] % np.uint64(partitions)).astype(np.int32), columns)

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for doc_id, at, words in zip(batch["doc_id"].to_pylist(), batch["places"], texts_as_words(batch["text"])):
                columns = suffixes_at(words, at.values.to_numpy().astype(np.int64), side)
                found.append([*columns, np.full(len(columns[0]), doc_id, np.int64)])
                size += len(columns[0])
                if size >= PACKED_SUFFIXES:
                    yield packed(found)
                    found, size = [], 0
        if size:
            yield packed(found)

    return docs.select("doc_id", "text").join(places, "doc_id").mapInArrow(file, PACKED).repartition(partitions, "part")


def sort_suffixes(seeds: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order by seed, then by ``words``, and how many words each has in common with the one before.

    Neighbours of different seeds have -1 in common.
    """
    order = np.lexsort((*words.T[::-1], seeds))
    seeds, words = seeds[order], words[order]
    differ = words[1:] != words[:-1]
    common = np.where(differ.any(1), differ.argmax(1), words.shape[1])
    return order, np.concatenate([[-1], np.where(seeds[1:] == seeds[:-1], common, -1)])


def shared_runs(seeds: np.ndarray, ids: np.ndarray, before: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The suffixes around whose seed another document has a whole run of words too.

    Returns their rows, the fewest and the most words before the seed that such a run
    begins with, and a document that has the run with the most.
    """
    side = before.shape[1]
    has_before, has_after = (before != 0).sum(1), (after != 0).sum(1)
    forward, backward = sort_suffixes(seeds, after), sort_suffixes(seeds, before)
    fewest, most, partner = np.full(len(ids), -1), np.full(len(ids), -1), np.zeros(len(ids), np.int64)

    def agree(suffixes: tuple[np.ndarray, np.ndarray], words: int) -> np.ndarray:
        group = np.empty(len(ids), np.int64)
        group[suffixes[0]] = np.cumsum(suffixes[1] < words)
        return group

    for k in range(side + 1):
        rows = np.flatnonzero((has_before >= k) & (has_after >= side - k))
        group = (agree(forward, side - k) * (len(ids) + 1) + agree(backward, k))[rows]
        order = np.lexsort((ids[rows], group))
        rows, group = rows[order], group[order]
        own, first, last = ids[rows], runs_of(group), len(rows) - 1 - runs_of(group[::-1])[::-1]
        other = np.where(own != own[first], own[first], own[last])
        rows, other = rows[other != own], other[other != own]
        fewest[rows] = np.where(most[rows] < 0, k, fewest[rows])
        most[rows], partner[rows] = k, other
    found = np.flatnonzero(most >= 0)
    return found, fewest[found], most[found], partner[found]


def join_stretches(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, other: np.ndarray) -> list[np.ndarray]:
    """Stretches of a document that overlap or touch as one, with the ``other`` of the first."""
    order = np.lexsort((other, starts, ids))
    ids, starts, ends, other = ids[order], starts[order], ends[order], other[order]
    shift = runs_of(ids) << 32  # keeps documents apart
    reach = np.maximum.accumulate(ends + shift)
    first = np.append(True, starts[1:] + shift[1:] > reach[:-1])
    return [ids[first], starts[first], (reach - shift)[np.append(first[1:], True)].astype(np.int32), other[first]]


def repeated_passages(docs: DataFrame, least: int = 50) -> DataFrame:
    """Every passage of at least ``least`` words (more than 20) that another document has too.

    Words are compared with A-Z in lower case, and the white space between them
    doesn't count. Returns ``doc_id, start, end, other_id``: the passage's first
    word and the one after its last, counted from 0, and a document that has (at
    least its beginning) too. Passages that repeat only within one document are
    left out, and rows with the same ``doc_id`` count as one document; null, empty
    and short texts, rows without ``doc_id`` and empty tables have none. Long texts
    are read whole, and further columns are ignored.
    """
    partitions = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), 1)
    side = least - SEED_WORDS

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for seeds, places, copies, before, after, ids in unpack(batches, [np.uint64, np.int32, np.int32, np.uint64, np.uint64, np.int64]):
            rows, fewest, most, other = shared_runs(seeds, ids, before.reshape(-1, side), after.reshape(-1, side))
            if len(rows):
                ids, starts, ends = ids[rows], places[rows] - most, places[rows] + copies[rows] - 1 - fewest + least
                yield pack((mix(ids.astype(np.uint64)) % np.uint64(partitions)).astype(np.int32),
                           [ids, starts.astype(np.int32), ends.astype(np.int32), other])

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in unpack(batches, [np.int64, np.int32, np.int32, np.int64]):
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in join_stretches(*columns)], ["doc_id", "start", "end", "other_id"])

    places = _shared_places(docs, side + 1, partitions)
    shared = _filed_suffixes(docs, places, side, partitions).mapInArrow(meet, PACKED)
    return shared.repartition(partitions, "part").mapInArrow(join, MATCH)


def merge_overlaps(matches: DataFrame) -> DataFrame:
    """One row for each stretch of a document that ``doc_id, start, end, other_id`` rows cover."""
    order = Window.partitionBy("doc_id").orderBy("start", "end")
    so_far = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce((F.col("start") > so_far).cast("int"), F.lit(1))
    alike = matches.groupBy("doc_id", "start", "end").agg(F.min("other_id").alias("other_id"))
    return (alike.withColumn("begins", begins).withColumn("passage", F.sum("begins").over(order))
            .groupBy("doc_id", "passage").agg(F.min("start").alias("start"), F.max("end").alias("end"), F.min(F.struct("start", "other_id")).alias("first"))
            .select("doc_id", "start", "end", F.col("first.other_id").alias("other_id")))

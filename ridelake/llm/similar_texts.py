"""Groups of texts whose word shingles are similar, found exactly.

Two sets with a Jaccard similarity of at least ``t`` differ in at most
``(1 - t) / (1 + t)`` times their summed size. Hashing all possible shingles
into one segment more than that leaves at least one segment in which the two
sets agree, so sets that share no segment need no comparison. Segments are
laid out by size band, since larger sets may differ in more shingles.

A segment in which a set has no shingle agrees with very many others. Such a
set spends that segment's share on another one instead, which then counts if
it differs by up to one shingle: the first few segments are filed with each
shingle left out in turn. How many are needed follows from the expected number
of empty segments, the cheaper choice unless a set has more than expected.

Sets that share a segment are first compared by short sketches that never
exceed the true difference, which leaves small clusters; in these, whole
shingle sets are compared. Large segments and clusters are cut into blocks
that meet in pairs, and only enough links are passed on to connect a group.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.components import connected_components
from ridelake.llm.seeds import PACKED, pack, texts_as_words, unpack
from ridelake.llm.storage import saved
from ridelake.llm.words import distinct, mix, shingle_codes
from ridelake.operators.relational import broadcast_if_small

BAND_RATIO = 1.25
BLOCK = 1000           # most sets compared with each other at a time, of one block
BLOCK_SHINGLES = 1 << 21
KEYS_PER_PARTITION = 2_000_000


def most_apart(size: int, percent: int) -> int:
    """Most shingles in which two similar sets of summed ``size`` differ."""
    return (100 - percent) * size // (100 + percent)


def bands(size: int, percent: int) -> Iterator[tuple[int, int, int, int]]:
    """The size bands under which a set of ``size`` is filed: number, smallest size, segments, reserve segments.

    These are its own band, and lower ones that hold sets small enough to be similar.
    """
    number = max(0, int(math.log(size, BAND_RATIO)) + 1)
    while number >= 0:
        low, high = math.ceil(BAND_RATIO ** number), math.ceil(BAND_RATIO ** (number + 1)) - 1
        if size * percent > high * 100:
            return
        if low <= size and low <= high:
            segments = most_apart(high + high * 100 // percent, percent) + 1
            empty = segments * math.exp(-low / segments)
            yield number, low, segments, min(segments, math.ceil(empty + math.sqrt(empty)))
        number -= 1


def segment_keys(codes: np.ndarray, percent: int) -> np.ndarray:
    """The keys under which a sorted set of shingle codes is filed."""
    keys = []
    mixed = mix(codes)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed)])
    for band, _, segments, reserve in bands(len(codes), percent):
        if segments == 1:
            continue  # only equal sets are similar
        edges = np.searchsorted(codes, (np.arange(1, segments) * (2.0 ** 64 / segments)).astype(np.uint64))
        edges = np.concatenate([[0], edges, [len(codes)]])
        held = np.diff(edges)
        salt = mix(np.arange(segments, dtype=np.uint64) + np.uint64(band << 40))
        exact = total[edges[1:]] - total[edges[:-1]]
        spare = held[:reserve] >= 2
        file_empty = (held == 0).sum() > spare.sum()
        keys.append(mix(exact + salt)[(held > 0) | file_empty])
        segment = np.repeat(np.arange(reserve), held[:reserve] * spare)
        if len(segment):
            one = mixed[:edges[reserve]][np.repeat(spare, held[:reserve])]
            keys.append(mix(exact[segment] - one + salt[segment]))
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def odd_sketch(codes: np.ndarray) -> bytes:
    """One bit per hash value, flipped by every shingle: two sketches differ in no more bits than the sets do."""
    bits = max(64, 1 << (len(codes) - 1).bit_length())
    flips = np.bincount((codes % np.uint64(bits)).astype(np.int64), minlength=bits) & 1
    return np.packbits(flips.astype(np.uint8)).tobytes()


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The sorted distinct shingle codes of every text."""
    for words in texts_as_words(texts):
        yield distinct(shingle_codes(words, width))


def set_id(codes: np.ndarray) -> int | None:
    """Identifies a set by all of its shingles; None for an empty one."""
    if not len(codes):
        return None
    return int(mix(np.array([mix(codes ^ np.uint64(0x5BF03635)).sum() + np.uint64(len(codes))], np.uint64))[0].astype(np.int64))


def _describe(docs: DataFrame, width: int) -> DataFrame:
    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(len(s), set_id(s), odd_sketch(s) if len(s) else None) for s in shingle_sets(batch["text"], width)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *(pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.binary())))],
                ["doc_id", "n_shingles", "set_id", "sketch"])

    return docs.select("doc_id", "text").mapInArrow(describe, "doc_id long, n_shingles long, set_id long, sketch binary")


def _shared_segments(docs: DataFrame, width: int, percent: int, partitions: int) -> DataFrame:
    """``cell, set_id``: sets that share a segment, in cells of up to two blocks."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        met: set[int] = set()
        for batch in batches:
            keys, ids = [], []
            for codes in shingle_sets(batch["text"], width):
                own = set_id(codes)
                if own is not None and own not in met:
                    met.add(own)
                    keys.append(segment_keys(codes, percent))
                    ids.append(np.full(len(keys[-1]), own, np.int64))
            if not keys:
                continue
            keys, ids = np.concatenate(keys), np.concatenate(ids)
            yield pack((keys % np.uint64(partitions)).astype(np.int32), [keys, ids])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys, ids in unpack(batches, [np.uint64, np.int64]):
            order = np.lexsort((ids, keys))
            keys, ids = keys[order], ids[order]
            new = np.ones(len(keys), bool)
            new[1:] = (keys[1:] != keys[:-1]) | (ids[1:] != ids[:-1])
            keys, ids = keys[new], ids[new]
            begins = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
            held = np.diff(begins)
            some = held > 1
            met: set[int] = set()
            out: list[tuple[np.ndarray, int]] = []
            for a, b in zip(begins[:-1][some].tolist(), begins[1:][some].tolist()):
                for members in block_pairs(ids[a:b]):
                    cell = int(mix(members.astype(np.uint64)).sum().astype(np.int64))
                    if cell not in met:  # one group of copies shares many segments
                        met.add(cell)
                        out.append((members, cell))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat([c for _, c in out], [len(m) for m, _ in out])), pa.array(np.concatenate([m for m, _ in out]))],
                    ["cell", "set_id"])

    filed = docs.select("text").mapInArrow(file, PACKED)
    return filed.repartition(partitions, "part").mapInArrow(meet, "cell long, set_id long").distinct()


def block_pairs(ids: np.ndarray) -> Iterator[np.ndarray]:
    """``ids`` in subsets of up to two blocks, such that any two ids meet in one."""
    if len(ids) <= 2 * BLOCK:
        yield ids
        return
    blocks = np.array_split(ids, -(-len(ids) // BLOCK))
    for i, one in enumerate(blocks):
        for other in blocks[i + 1:]:
            yield np.concatenate([one, other])


def spanning_links(n: int, linked_to: Callable[[int], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what ``linked_to(i)``, the neighbours of ``i`` after it, connects."""
    group, links = np.arange(n), []
    for i in range(n - 1):
        near = linked_to(i)
        while len(near := near[group[near] != group[i]]):
            links.append((i, int(near[0])))
            group[group == group[near[0]]] = group[i]
    return links


def _in_cells(rows: DataFrame, connect: Callable[[pa.Table], list[tuple[int, int]]]) -> DataFrame:
    """Links ``a, b`` that ``connect`` finds among the rows of each ``cell``, given as row numbers."""

    def walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def result(table: pa.Table) -> pa.RecordBatch:
            ids, found = table["set_id"].to_numpy(), np.array(connect(table), np.int64).reshape(-1, 2)
            return pa.RecordBatch.from_arrays([pa.array(ids[found[:, 0]]), pa.array(ids[found[:, 1]])], ["a", "b"])

        rest: list[pa.RecordBatch] = []  # the cell that the batches so far end with
        for batch in batches:
            cell = batch["cell"].to_numpy()
            cuts = np.flatnonzero(cell[1:] != cell[:-1]) + 1
            if rest and rest[-1]["cell"][-1].as_py() != cell[0]:
                cuts = np.append(0, cuts)
            start = 0
            for cut in cuts.tolist():
                yield result(pa.Table.from_batches([*rest, batch[start:cut]]))
                rest, start = [], cut
            rest.append(batch[start:])
        if rest:
            yield result(pa.Table.from_batches(rest))

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(walk, "a long, b long").distinct()


def _compare_sketches(percent: int) -> Callable[[pa.Table], list[tuple[int, int]]]:
    def connect(table: pa.Table) -> list[tuple[int, int]]:
        sketches = [np.frombuffer(x, np.uint64) for x in table["sketch"].to_pylist()]
        sizes = table["n_shingles"].to_numpy()
        words = min(map(len, sketches))  # a longer sketch folds onto a shorter one
        bits = np.stack([np.bitwise_xor.reduce(x.reshape(-1, words), axis=0) for x in sketches])

        def linked_to(i: int) -> np.ndarray:
            apart = np.bitwise_count(bits[i + 1:] ^ bits[i]).sum(axis=1)
            return i + 1 + np.flatnonzero(apart <= most_apart(sizes[i + 1:] + sizes[i], percent))

        return spanning_links(len(bits), linked_to)

    return connect


def _compare_sets(width: int, percent: int) -> Callable[[pa.Table], list[tuple[int, int]]]:
    def connect(table: pa.Table) -> list[tuple[int, int]]:
        sets = list(shingle_sets(table["text"].combine_chunks(), width))
        sizes = np.array([len(s) for s in sets])
        codes, held = np.unique(np.concatenate(sets), return_inverse=True)
        begins = np.cumsum(sizes) - sizes
        own = np.zeros(len(codes), np.int64)

        def linked_to(i: int) -> np.ndarray:
            mine = held[begins[i]:begins[i] + sizes[i]]
            own[mine] = 1
            both = np.add.reduceat(own[held[begins[i + 1]:]], begins[i + 1:] - begins[i + 1])
            own[mine] = 0
            return i + 1 + np.flatnonzero(100 * both >= percent * (sizes[i] + sizes[i + 1:] - both))

        return spanning_links(len(sets), linked_to)

    return connect


def group_similar(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """The group of similar documents that each document belongs to.

    A document's set holds its distinct runs of ``width`` words, with A-Z in lower
    case; fewer words are one run. Two documents link when 100 times the size of
    their sets' intersection is at least ``percent`` times that of the union.
    Returns ``doc_id, n_shingles, component_id`` for every row: the smallest
    ``doc_id`` that links lead to. Null texts and texts without words have no
    shingles and link with nothing.
    """
    spark = docs.sparkSession
    described = saved(_describe(docs, width), "shingle_sets")
    sets = saved(described.where("set_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.max("n_shingles").alias("n_shingles"), F.max("sketch").alias("sketch")), "distinct_sets")
    total = described.agg(F.sum("n_shingles")).first()[0] or 0
    partitions = max(int(spark.conf.get("spark.sql.shuffle.partitions")), total // KEYS_PER_PARTITION + 1)

    cells = _shared_segments(docs, width, percent, partitions)
    near = _in_cells(cells.join(sets.drop("doc_id"), "set_id"), _compare_sketches(percent))
    clusters = connected_components(near)
    blocked = saved(_cluster_cells(clusters, sets), "clusters")
    texts = docs.select("doc_id", "text").join(broadcast_if_small(blocked), "doc_id")
    links = _in_cells(texts, _compare_sets(width, percent))
    groups = connected_components(_as_documents(links, sets))
    whole = sets.select("set_id", F.col("doc_id").alias("node")).join(groups, "node", "left").select(
        "set_id", F.coalesce("component", "node").alias("component_id"))
    return described.join(whole, "set_id", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _cluster_cells(clusters: DataFrame, sets: DataFrame) -> DataFrame:
    """``doc_id, set_id, cell``: one document for each set of a cluster, in every cell where it meets others."""
    members = clusters.join(sets, clusters["node"] == sets["set_id"]).select("component", "set_id", "doc_id", "n_shingles")
    blocks = F.greatest(F.ceil(F.count("*") / BLOCK), F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES))
    sized = members.groupBy("component").agg(blocks.alias("blocks"))
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    other = F.explode(F.expr("sequence(0L, blocks - 1)"))
    return (members.join(sized, "component").withColumn("block", block).select("*", other.alias("other"))
            .select("doc_id", "set_id", F.xxhash64("component", F.least("block", "other"), F.greatest("block", "other")).alias("cell")))


def _as_documents(links: DataFrame, sets: DataFrame) -> DataFrame:
    first, second = (sets.select(F.col("set_id").alias(x), F.col("doc_id").alias(f"doc_{x}")) for x in "ab")
    return links.join(first, "a").join(second, "b").select(F.col("doc_a").alias("a"), F.col("doc_b").alias("b"))

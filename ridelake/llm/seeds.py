"""Shared runs of words across documents, found through content-selected seeds.

Of any ``window`` successive runs of ``width`` words, the one with the smallest
hash is a seed. The choice depends on the words alone, so two texts that share
``width + window - 1`` words in a row select a common seed there. Seeds travel
as packed arrays, one row per task and partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ridelake.llm.words import shingle_codes, slices, split_words, text_bytes, word_codes

PACKED = "part int, columns array<binary>"


def pack(part: np.ndarray, columns: list[np.ndarray]) -> pa.RecordBatch:
    """One row per value of ``part``, holding its share of every column as bytes."""
    order = np.argsort(part, kind="stable")
    part, columns = part[order].astype(np.int32), [c[order] for c in columns]
    cuts = np.append(np.flatnonzero(np.diff(part, prepend=-1)), len(part)).tolist()
    return pa.RecordBatch.from_arrays(
        [pa.array(part[cuts[:-1]]), pa.array([[c[a:b].tobytes() for c in columns] for a, b in zip(cuts, cuts[1:])], pa.list_(pa.binary()))],
        ["part", "columns"])


def unpack(batches: Iterator[pa.RecordBatch], types: list[type]) -> Iterator[list[np.ndarray]]:
    """The columns of each ``part`` whose packed rows a task has received."""
    parts: dict[int, list[list[bytes]]] = {}
    for batch in batches:
        for part, columns in zip(batch["part"].to_pylist(), batch["columns"].to_pylist()):
            parts.setdefault(part, []).append(columns)
    for part in sorted(parts):
        rows = parts.pop(part)
        yield [np.frombuffer(b"".join(r[k] for r in rows), t) for k, t in enumerate(types)]


def texts_as_words(texts: pa.Array) -> Iterator[np.ndarray]:
    """The word codes of every text, with A-Z in lower case."""
    for low, high in slices(texts):
        data, bounds = text_bytes(texts[low:high])
        starts, ends, first = split_words(data, bounds)
        codes = word_codes(data, starts, ends, fold_case=True)
        yield from np.split(codes, first[1:-1])


def _slide(x: np.ndarray, window: int, pick: np.ufunc) -> np.ndarray:
    """The least or greatest value of every ``window`` successive ones."""
    size = 1
    while 2 * size <= window:
        x, size = pick(x[:-size], x[size:]), 2 * size
    return pick(x[:len(x) - window + size], x[window - size:]) if size < window else x


def select_seeds(words: np.ndarray, width: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Position and hash of every seed; of equal runs in a row, one in ``width``."""
    if len(words) < width + window - 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = shingle_codes(words, width)
    least = _slide(runs, window, np.minimum)
    edge = np.zeros(window - 1, np.uint64)
    chosen = _slide(np.concatenate([edge, least, edge]), window, np.maximum) == runs
    at = np.flatnonzero(chosen & ((np.arange(len(runs)) - runs_of(runs)) % width == 0))
    return at, runs[at]


def filed_seeds(docs: DataFrame, width: int, window: int, partitions: int) -> DataFrame:
    """Packed rows of all seeds' hash, ``doc_id`` and position, dealt out by hash."""

    def file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, places = [], [], []
            for doc_id, words in zip(batch["doc_id"].to_pylist(), texts_as_words(batch["text"])):
                at, seeds = select_seeds(words, width, window)
                keys.append(seeds)
                ids.append(np.full(len(at), doc_id, np.int64))
                places.append(at.astype(np.int32))
            if keys:
                keys = np.concatenate(keys)
                yield pack((keys % np.uint64(partitions)).astype(np.int32), [keys, np.concatenate(ids), np.concatenate(places)])

    return docs.where("doc_id is not null").select("doc_id", "text").mapInArrow(file, PACKED).repartition(partitions, "part")


SEED_TYPES = [np.uint64, np.int64, np.int32]


def runs_of(*keys: np.ndarray) -> np.ndarray:
    """The first row of every run of equal keys, for each row."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
    first = np.flatnonzero(new)
    return np.repeat(first, np.diff(np.append(first, len(new))))

"""Language identification by prediction by partial matching.

For every language, a tree of byte contexts learned from labelled texts gives
the probability of the next byte after the last few; where the byte was never
seen there, an escape leads to the next shorter context. The language that
needs the fewest bits for a text is the prediction. The statistics are frozen
after training, so all bytes of many texts are scored together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.words import slices, text_bytes

ORDER = 4  # bytes of context
UNKNOWN = "und"


def padded(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes plus one, with ``ORDER`` zeros before each text, and where each text's padding begins."""
    data, bounds = text_bytes(texts)
    gaps = np.arange(1, len(bounds)) * ORDER
    out = np.zeros(len(data) + len(texts) * ORDER, np.int64)
    out[np.arange(len(data)) + np.repeat(gaps, np.diff(bounds))] = data.astype(np.int64) + 1
    return out, bounds[:-1] + gaps - ORDER


def count_grams(docs: DataFrame) -> DataFrame:
    """How often each byte follows each ``ORDER`` bytes, by ``lang``; a gram is its digits to the base 257."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                texts = batch["text"].filter(pa.compute.equal(batch["lang"], lang))
                for low, high in slices(texts):
                    symbols, _ = padded(texts[low:high])
                    n = len(symbols) - ORDER
                    gram = sum(symbols[k:k + n] * 257 ** (ORDER - k) for k in range(ORDER + 1))
                    gram, uses = np.unique(gram[symbols[ORDER:] > 0], return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang.as_py()] * len(gram), pa.string()), pa.array(gram), pa.array(uses)], ["lang", "gram", "uses"])

    grams = docs.select("lang", "text").mapInArrow(count, "lang string, gram long, uses long")
    return grams.groupBy("lang", "gram").agg(F.sum("uses").alias("uses"))


class ContextTrees:
    """Code lengths of all known grams in every language, in one tree of symbols.

    ``child[node, symbol]`` is a longer gram's node, or 0 if no language has it.
    ``bits[node]`` are the bits for the gram's last byte after the ones before,
    escapes included, and ``escape[node]`` those for leaving a context.
    """

    def __init__(self, langs: np.ndarray, grams: np.ndarray, uses: np.ndarray):
        self.langs = sorted(set(langs.tolist()))
        lang = np.searchsorted(self.langs, langs)
        digits = np.stack([grams // 257 ** (ORDER - k) % 257 for k in range(ORDER + 1)])
        known = np.union1d(digits, [0])
        self.symbol = np.full(257, len(known), np.int32)  # bytes never met share the last symbol
        self.symbol[known] = np.arange(len(known))
        width = len(known) + 1
        digits = self.symbol[digits].astype(np.int64)
        n = len(self.langs)
        nodes, tables = [np.zeros(1, np.int64)], []
        for depth in range(1, ORDER + 2):
            key = sum(digits[ORDER + 1 - depth + k] * width ** (depth - 1 - k) for k in range(depth))
            keys = np.union1d(key, [0])  # 0 is padding alone, the context of a text's first byte
            table = np.zeros((len(keys), n))
            np.add.at(table, (np.searchsorted(keys, key), lang), uses)
            nodes.append(keys)
            tables.append(table)
        first = np.cumsum([1, *(len(x) for x in nodes[1:])])
        self.child = np.zeros((first[-2], width), np.int32)
        self.bits = np.zeros((first[-1], n), np.float32)
        self.escape = np.zeros((first[-2], n), np.float32)
        shorter = np.full((1, n), 8.0)
        for depth in range(1, ORDER + 2):
            keys, table = nodes[depth], tables[depth - 1]
            parent = np.searchsorted(nodes[depth - 1], keys // width) if depth > 1 else np.zeros(len(keys), np.int64)
            total, kinds = np.zeros((2, len(nodes[depth - 1]), n))
            np.add.at(total, parent, table)
            np.add.at(kinds, parent, table > 0)
            with np.errstate(divide="ignore", invalid="ignore"):
                escape = np.where(total > 0, np.log2((total + kinds) / kinds), 0)
                seen = np.log2((total + kinds)[parent] / table)
            below = np.searchsorted(nodes[depth - 1], keys % width ** (depth - 1)) if depth > 1 else np.zeros(len(keys), np.int64)
            cost = np.where(table > 0, seen, escape[parent] + shorter[below])
            base = first[depth - 2] if depth > 1 else 0
            self.escape[base:base + len(escape)] = escape
            self.child[base + parent, keys % width] = first[depth - 1] + np.arange(len(keys))
            self.bits[first[depth - 1]:first[depth]] = cost
            shorter = cost

    @classmethod
    def from_arrays(cls, parts: dict) -> ContextTrees:
        """The trees whose ``vars`` are ``parts``."""
        trees = cls.__new__(cls)
        vars(trees).update(parts)
        return trees

    def score(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each text."""
        symbols, begins = padded(texts)
        code = self.symbol[symbols]
        n = len(code) - ORDER
        paths = [np.zeros(len(code), np.int32)]  # node of the gram of each length that begins here
        for depth in range(ORDER + 1):
            node = np.zeros(len(code), np.int32)
            node[:len(code) - depth] = self.child[paths[-1][:len(code) - depth], code[depth:]]
            if depth:
                node[paths[-1] == 0] = 0
            paths.append(node)
        node = paths[ORDER + 1][:n]
        bits = self.bits[node]
        missing = np.flatnonzero(node == 0)
        for depth in range(ORDER, -1, -1):  # the context has ``depth`` bytes and ends before missing + ORDER
            start = missing + ORDER - depth
            context = paths[depth][start]
            bits[missing] += np.where((context > 0)[:, None] | (depth == 0), self.escape[context], 0)
            if not depth:
                bits[missing] += 8
                break
            shorter = paths[depth][start + 1]
            bits[missing] += self.bits[shorter]
            missing = missing[shorter == 0]
        bits[symbols[ORDER:] == 0] = 0
        total = np.zeros((len(texts), len(self.langs)))
        some = begins < n
        if some.any():
            total[some] = np.add.reduceat(bits, begins[some], axis=0, dtype=np.float64)
        return total


def held_out(doc_id: Column) -> Column:
    """A fixed fifth of all documents, never learned from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def has_letters(text: Column) -> Column:
    """Whether a text has any letter; false for null."""
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_languages(docs: DataFrame, per_language: int = 1000) -> DataFrame:
    """Predict the language of every document from its text alone.

    Learns from about ``per_language`` labelled documents of each language (all,
    if there are fewer), chosen by a hash and never from the held-out fifth.
    Returns ``doc_id, held_out, lang_pred, score``; ``score`` is the probability of
    the language among those learned. Texts that are null or have no letter are
    ``und`` with score 0, and so is every text when there is nothing to learn from.
    Repeated rows are judged one by one, other columns don't matter, and an empty
    table gives no rows. A text is held whole by one task, at about 100 bytes a byte.
    """
    spark = docs.sparkSession
    result = "doc_id long, lang_pred string, score double"
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    share = {r["lang"]: min(1.0, per_language / r["count"]) for r in labelled.groupBy("lang").count().collect()}
    if share:
        place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)
        shares = F.create_map(*[F.lit(x) for pair in share.items() for x in pair])
        grams = count_grams(labelled.where(place < shares[F.col("lang")])).toPandas()
    trees = ContextTrees(grams.lang.to_numpy(), grams.gram.to_numpy(), grams.uses.to_numpy()) if share and len(grams) else None
    # Only arrays are sent, so executors need not have this package to read them.
    shared = spark.sparkContext.broadcast(trees and vars(trees))

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = ContextTrees.from_arrays(shared.value) if shared.value else None
        for batch in batches:
            for low, high in slices(batch["text"]):
                if model is None:
                    lang, score = [UNKNOWN] * (high - low), np.zeros(high - low)
                else:
                    bits = model.score(batch["text"][low:high])
                    best = bits.argmin(axis=1)
                    lang = np.array(model.langs, object)[best]
                    score = 1 / np.exp2(np.maximum(bits.min(axis=1, keepdims=True) - bits, -1000)).sum(axis=1)
                yield pa.RecordBatch.from_arrays([batch["doc_id"][low:high], pa.array(lang, pa.string()), pa.array(score),
                                                  batch["letters"][low:high]], ["doc_id", "lang_pred", "score", "letters"])

    found = docs.select("doc_id", "text", has_letters(F.col("text")).alias("letters")).mapInArrow(predict, result + ", letters boolean")
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        F.when(F.col("letters"), F.col("lang_pred")).otherwise(UNKNOWN).alias("lang_pred"),
                        F.when(F.col("letters"), F.col("score")).otherwise(0.0).alias("score"))

"""Byte-level BPE: whole texts to token ids and back, from a file of merge ranks.

A text is split into pre-tokens, and each is merged on its own: of all pairs of
neighbouring tokens, the one whose bytes have the lowest rank becomes one token,
the leftmost first. The pairs wait in buckets by rank, and a bitmap over the
ranks, with a bitmap over its words above, finds the lowest bucket in two
steps. So a pre-token of a million bytes costs about as much a byte as a word.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridelake.llm.words import slices

# How the vocabulary's texts were split before its merges were learned.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
TEXT_AT_ONCE = 1 << 20
MOST_PIECES, LONGEST_KEPT = 500_000, 64


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from lines of base64 and number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


class RankQueue:
    """Positions waiting by rank; ``pop`` gives the lowest rank's leftmost one."""

    def __init__(self, ranks: int):
        self.shift = (ranks.bit_length() + 1) // 2
        self.low = (1 << self.shift) - 1
        self.words = [0] * ((ranks >> self.shift) + 1)  # a bit for each rank that has positions
        self.top = 0  # and one for each word that has bits
        self.waiting: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        held = self.waiting.get(rank)
        if held is None:
            self.waiting[rank] = [position]
            word = rank >> self.shift
            self.words[word] |= 1 << (rank & self.low)
            self.top |= 1 << word
        else:
            heappush(held, position)

    def fill(self, ranks: list[int]) -> None:
        """Push every position of ``ranks`` that has one (isn't -1); nothing may be waiting."""
        waiting, words, shift, low, top = self.waiting, self.words, self.shift, self.low, 0
        for position, rank in enumerate(ranks):
            if rank >= 0:
                if rank in waiting:
                    waiting[rank].append(position)
                else:
                    waiting[rank] = [position]
                    word = rank >> shift
                    words[word] |= 1 << (rank & low)
                    top |= 1 << word
        self.top = top

    def pop(self) -> tuple[int, int]:
        """Only while ``top`` isn't 0."""
        word = (self.top & -self.top).bit_length() - 1
        bits = self.words[word]
        lowest = bits & -bits
        rank = word << self.shift | lowest.bit_length() - 1
        held = self.waiting.pop(rank)
        if len(held) > 1:
            self.waiting[rank] = held
            return rank, heappop(held)
        self.words[word] = bits = bits ^ lowest
        if not bits:
            self.top ^= 1 << word
        return rank, held[0]


class BytePairs(dict):
    """Ids of pre-tokens as little-endian 32-bit numbers; a missing one is encoded and kept."""

    def __init__(self, ranks: dict[bytes, int]):
        super().__init__()
        self.ranks = ranks
        self.queue = RankQueue(max(ranks.values()) + 1)

    def __missing__(self, piece: str) -> bytes:
        data = piece.encode(errors="replace")
        whole = self.ranks.get(data)
        ids = b"".join([i.to_bytes(4, "little") for i in (self.merge(data) if whole is None else [whole])])
        if len(piece) <= LONGEST_KEPT:
            if len(self) >= MOST_PIECES:
                self.clear()
            self[piece] = ids
        return ids

    def merge(self, data: bytes) -> list[int]:
        """Token ids of one pre-token."""
        rank_of, queue, end = self.ranks.get, self.queue, len(data)
        push, pop = queue.push, queue.pop
        # A token begins at ``i`` and ends where the next begins; ``pair[i]`` is the rank it has with the next.
        after, before = list(range(1, end + 2)), list(range(-1, end))
        pair = [rank_of(data[i:i + 2], -1) for i in range(end - 1)]
        pair.append(-1)
        queue.fill(pair)
        while queue.top:
            rank, i = pop()
            if pair[i] != rank:  # a merge has changed this pair since
                continue
            gone = after[i]
            pair[gone] = -1
            after[i] = next_one = after[gone]
            before[next_one] = i
            pair[i] = rank = rank_of(data[i:after[next_one]], -1) if next_one < end else -1
            if rank >= 0:
                push(rank, i)
            if i:
                i = before[i]
                pair[i] = rank = rank_of(data[i:next_one], -1)
                if rank >= 0:
                    push(rank, i)
        ids, i = [], 0
        while i < end:
            ids.append(self.ranks[data[i:after[i]]])
            i = after[i]
        return ids

    def encode(self, text: str, split: regex.Pattern) -> bytes:
        """Ids of a whole text. A long one is split part by part, between a word and white space."""
        found, start = [], 0
        while start < len(text):
            cut = WORD_END.search(text, start + TEXT_AT_ONCE)
            end = cut.end() if cut else len(text)
            found.append(b"".join(map(self.__getitem__, split.findall(text, start, end))))
            start = end
        return b"".join(found)


WORD_END = regex.compile(r"\S(?=\s)")


def encode_texts(docs: DataFrame, ranks_path: str, split: str = SPLIT) -> DataFrame:
    """``doc_id`` and the token ``ids`` of every text, packed as little-endian 32-bit numbers.

    ``ranks_path`` is a file that executors can read; ``split`` is the pattern whose matches
    are merged separately. Special tokens count as ordinary text. A null or empty text has
    no ids, repeated rows are encoded one by one, and other columns are left out. A text is
    held whole by its task, and a single pre-token takes about 200 bytes of memory a byte.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, pattern = BytePairs(read_ranks(ranks_path)), regex.compile(split)
        for batch in batches:
            for low, high in slices(batch["text"]):
                ids = [pairs.encode(text or "", pattern) for text in batch["text"][low:high].to_pylist()]
                yield pa.RecordBatch.from_arrays([batch["doc_id"][low:high], pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def decode_ids(encoded: DataFrame, ranks_path: str) -> DataFrame:
    """``doc_id``, ``ids`` and the ``bytes`` they stand for, from the result of ``encode_texts``.

    Null ids give no bytes; an id that the vocabulary lacks is an error.
    """

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in read_ranks(ranks_path).items()}
        for batch in batches:
            texts = [b"".join(map(tokens.__getitem__, np.frombuffer(ids or b"", "<u4").tolist())) for ids in batch["ids"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["ids"], pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"])

    return encoded.select("doc_id", "ids").mapInArrow(decode, "doc_id long, ids binary, bytes binary")

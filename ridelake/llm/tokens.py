"""Token ids of whole texts, encoding every distinct word once per task.

Byte-level BPE never merges across the start of a word (the white space
character before it belongs to the word) or between an ASCII letter and the
full stop or comma after it, so a text's ids are those of its pieces between
such places. Pieces are told apart by 64-bit codes and looked up in sorted
arrays; only pieces a task has not met before reach the tokenizer.
"""

from __future__ import annotations

import os

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ridelake.llm.words import split_words, text_bytes, word_codes


def piece_starts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Where pieces begin that encode alike alone and in their text."""
    starts, _, first = split_words(data, bounds)
    starts = np.delete(starts, first[:-1][first[:-1] < first[1:]])  # a text's first word begins with the text
    lead, after = data[starts], data[np.minimum(starts + 1, len(data) - 1)]
    # White space beyond ASCII goes on with the white space before it.
    joined = ((lead >= 0xE1) & (lead <= 0xE3)) | ((lead == 0xC2) & ((after == 0x85) | (after == 0xA0)))
    joined |= (lead == 60) & (after == 124)  # and so does the text before a special token such as <|endoftext|>
    lower = data[:-1] | 32
    stop = np.flatnonzero((lower >= 97) & (lower <= 122) & ((data[1:] == 44) | (data[1:] == 46))) + 1
    begins = np.zeros(len(data), bool)
    begins[bounds[:-1][bounds[:-1] < bounds[1:]]] = True
    begins[starts[~joined] - 1] = True
    begins[stop] = True
    return np.flatnonzero(begins)


class WordTokenizer:
    """Encodes texts with a tokenizer file of the ``tokenizers`` library."""

    # Words kept for later texts; beyond it the memory starts afresh.
    MOST_WORDS = 1_000_000

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark gives every core a task of its own
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.codes = np.empty(0, np.uint64)
        self.first = np.empty(0, np.int64)
        self.count = np.empty(0, np.int64)
        self.ids = np.empty(0, np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids end to end, and where each text's ids begin (with the total last)."""
        data, bounds = text_bytes(texts)
        begins = piece_starts(data, bounds)
        ends = np.append(begins[1:], len(data))
        slots = self._slots(data, begins, ends)
        count = self.count[slots]
        total = np.concatenate([[0], np.cumsum(count)])
        where = np.arange(total[-1]) - np.repeat(total[:-1] - self.first[slots], count)
        return self.ids[where], total[np.searchsorted(begins, bounds)]

    def _slots(self, data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Index of each word in ``codes``, after adding new ones."""
        codes, example, inverse = np.unique(word_codes(data, begins, ends), return_index=True, return_inverse=True)
        if len(self.codes) + len(codes) > self.MOST_WORDS:
            self._forget()
        at = np.searchsorted(self.codes, codes)
        new = np.ones(len(codes), bool)
        inside = at < len(self.codes)
        new[inside] = self.codes[at[inside]] != codes[inside]
        if new.any():
            raw = data.tobytes()
            words = [raw[b:e].decode() for b, e in zip(begins[example[new]].tolist(), ends[example[new]].tolist())]
            ids = []
            for k in range(0, len(words), 10_000):
                ids += [x.ids for x in self.tokenizer.encode_batch_fast(words[k:k + 10_000], add_special_tokens=False)]
            count = np.array([len(x) for x in ids], np.int64)
            first = len(self.ids) + np.cumsum(count) - count
            self.ids = np.concatenate([self.ids, np.array([i for x in ids for i in x], np.uint32)])
            order = np.argsort(np.concatenate([self.codes, codes[new]]), kind="stable")
            self.codes = np.concatenate([self.codes, codes[new]])[order]
            self.first = np.concatenate([self.first, first])[order]
            self.count = np.concatenate([self.count, count])[order]
            at = np.searchsorted(self.codes, codes)
        return at[inverse]

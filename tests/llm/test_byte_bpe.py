import random
import sys
import unicodedata

import numpy as np
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from ridelake.llm import byte_bpe
from ridelake.llm.byte_bpe import SPLIT, BytePairs, RankQueue, decode_ids, encode_texts, read_ranks
from ridelake.llm.jobs import merge_ranks
from tests.llm.rows import DOCUMENTS, documents


@pytest.fixture(scope="module")
def pairs():
    return BytePairs(read_ranks(merge_ranks()))


@pytest.fixture(scope="module")
def known(pairs):
    return tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=pairs.ranks, special_tokens={})


def ids_of(pairs, text):
    return np.frombuffer(pairs.encode(text, regex.compile(SPLIT)), "<u4").tolist()


def odd_texts():
    """Made-up texts: long runs without a break, many scripts, white space of every kind."""
    rng = random.Random(2)
    letters = "".join(rng.choice("abcdeABéß漢字ыя") for _ in range(5000))
    return ["", " ", "a", "aaaaaaaaa" * 700, letters, letters[:300] + "  \n\n  x\t\ty  　z \r\n ", "it's we'll I'D '' 12345 ½²",
            "🙂👍🏽 é ‍﻿", "=" * 3000 + "-" * 999, "<|endoftext|>", "x\x1c\x1d\x85y", "".join(map(chr, range(0x250)))]


def test_ids_equal_the_reference_encoder(pairs, known):
    for text in odd_texts() + [r[1] or "" for r in documents()]:
        assert ids_of(pairs, text) == known.encode_ordinary(text)


def test_every_character(pairs, known):
    # Libraries differ on characters that only the latest Unicode versions assign.
    kept = [c for c in map(chr, range(sys.maxunicode + 1)) if unicodedata.category(c) not in ("Cn", "Cs")]
    text = "a".join(kept[::7])
    assert ids_of(pairs, text) == known.encode_ordinary(text)


@settings(max_examples=300, deadline=None)
@given(st.text(alphabet="ab 's\né中1.", max_size=60))
def test_any_text(pairs, known, text):
    assert ids_of(pairs, text) == known.encode_ordinary(text)


def test_long_texts_are_split_where_nothing_is_merged(pairs, known, monkeypatch):
    monkeypatch.setattr(byte_bpe, "TEXT_AT_ONCE", 3)
    for text in odd_texts():
        assert ids_of(pairs, text) == known.encode_ordinary(text)


def test_queue_gives_lowest_rank_then_leftmost():
    rng = random.Random(1)
    queue, held = RankQueue(70_000), []
    for _ in range(5000):
        if rng.random() < 0.6:
            entry = (rng.choice([rng.randrange(70_000), 5, 255, 256]), rng.randrange(1000))
            queue.push(*entry)
            held.append(entry)
        else:
            want = min(held, default=None)
            assert bool(queue.top) == bool(held)
            if want:
                assert queue.pop() == want
                held.remove(want)


def test_round_trip(spark, known):
    rows = documents() + [(500 + i, t, None, None, 0) for i, t in enumerate(odd_texts())] + [(None, "x y", None, None, None)] * 2
    docs = spark.createDataFrame(rows, DOCUMENTS).selectExpr("*", "1 as ids", "2 as bytes")
    found = decode_ids(encode_texts(docs, merge_ranks()), merge_ranks()).collect()
    key = lambda r: (r[0] is None, r[0])
    for row, (_, text, *_) in zip(sorted(found, key=key), sorted(rows, key=key), strict=True):
        assert bytes(row["bytes"]).decode() == (text or "")
        assert np.frombuffer(row["ids"], "<u4").tolist() == known.encode_ordinary(text or "")


def test_no_texts(spark):
    assert decode_ids(encode_texts(spark.createDataFrame([], DOCUMENTS), merge_ranks()), merge_ranks()).collect() == []

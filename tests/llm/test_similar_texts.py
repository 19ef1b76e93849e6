import re

import numpy as np
import pytest

from ridelake.llm.components import connected_components
from ridelake.llm.similar_texts import group_similar, most_apart, segment_keys
from tests.llm.rows import DOCUMENTS, documents


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    n = min(width, len(words))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if words else set()


def brute_force(rows, width, percent):
    sets = {r[0]: shingles(r[1], width) for r in rows}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and sets[a] and sets[b] and 100 * both >= percent * len(sets[a] | sets[b]) and group[a] != group[b]:
                low, high = sorted((group[a], group[b]))
                group = {i: low if g == high else g for i, g in group.items()}
    return {i: (len(sets[i]), group[i]) for i in sets}


@pytest.mark.parametrize("width,percent", [(3, 90), (5, 80), (1, 60)])
def test_groups_equal_brute_force(spark, width, percent):
    rows = documents()
    found = group_similar(spark.createDataFrame(rows, DOCUMENTS), width, percent).collect()
    assert len(found) == len(rows)
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(rows, width, percent)


def test_blocks_of_large_groups_meet(spark, monkeypatch):
    monkeypatch.setattr("ridelake.llm.similar_texts.BLOCK", 4)
    rows = documents(3)
    found = group_similar(spark.createDataFrame(rows, DOCUMENTS), 3, 90).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in found} == brute_force(rows, 3, 90)


def test_empty_table(spark):
    assert group_similar(spark.createDataFrame([], DOCUMENTS)).collect() == []


@pytest.mark.parametrize("percent", [80, 90])
def test_similar_sets_share_a_key(percent):
    rng = np.random.default_rng(5)
    for size in [*range(2, 40), 100, 500, 3000]:
        codes = rng.integers(0, 2 ** 64, size, np.uint64)
        for _ in range(20):
            apart = most_apart(2 * size, percent)
            lost = int(rng.integers(0, apart + 1))
            other = np.concatenate([codes[lost:], rng.integers(0, 2 ** 64, int(rng.integers(0, apart - lost + 1)), np.uint64)])
            both = size - lost
            if not len(other) or 100 * both < percent * (size + len(other) - both) or lost + len(other) - both == 0:
                continue
            keys = [segment_keys(np.unique(x), percent) for x in (codes, other)]
            assert np.intersect1d(*keys).size, (size, lost, len(other))


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(1, 60)]
    star = [(100, i) for i in range(101, 160)]
    edges = spark.createDataFrame([(b, a) if a % 3 else (a, b) for a, b in chain + star] + [(7, 7), (200, 200), (1, 2)], "a long, b long")
    found = {r["node"]: r["component"] for r in connected_components(edges).collect()}
    assert found == {i: 1 for i in range(1, 61)} | {i: 100 for i in range(100, 160)}

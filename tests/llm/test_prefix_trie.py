import hashlib
import random

import pytest

from ridelake.llm.prefix_trie import id_list_digests, prefix_trie

TURNS = "conv_id long, turn long, role string, text string"


def brute_force(rows, members=()):
    talks = {i: [] for i in members}
    for conv_id, turn, role, text in rows:
        if conv_id is not None:
            talks.setdefault(conv_id, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: tuple((role, text) for *_, role, text in sorted(own)) for i, own in talks.items()}
    nodes = {}
    for i, own in talks.items():
        for d in range(len(own) + 1):
            nodes.setdefault(own[:d], []).append(i)
    found = {}
    for node in sorted(nodes, key=len, reverse=True):
        children = [x for x in found if len(x) == len(node) + 1 and x[:-1] == node]
        ends = ",".join(str(i) for i in sorted(i for i in nodes[node] if talks[i] == node))
        found[node] = (min(nodes[node]), len(node), min(nodes[node[:-1]]) if node else None, len(nodes[node]), len(children),
                       sum(found[x][5] for x in children) or 1,
                       sum(found[x][6] for x in children) + (len(nodes[node]) - 1) * (len(node[-1][1]) if node else 0),
                       hashlib.sha256(ends.encode()).hexdigest())
    return sorted(found.values(), key=str)


def conversations():
    """Made-up chats that branch off from each other, one of them very long, with missing values and repeated rows."""
    rng = random.Random(3)
    rows = []
    for i in range(80):
        own = [("user" if k % 2 else None, rng.choice(["", "é", "ab", None])) for k in range(rng.randrange(1, 7))]
        rows += [(i * 40_000, k if k else None, role, text) for k, (role, text) in enumerate(own)]
    rows += [(7, k, "user", "x" * (k % 5)) for k in range(90)] + [(8, k, "user", "x" * (k % 5)) for k in range(70)]
    return rows + [(9, 1, "user", "b"), (9, 1, "user", "a"), (9, 1, "user", "a"), (None, 1, "user", "lost")]


@pytest.mark.parametrize("band", [4, 100])
def test_trie_equals_brute_force(spark, band):
    turns = spark.createDataFrame(conversations(), TURNS).selectExpr("*", "1 as depth", "2 as length", "3 as segment")
    members = spark.createDataFrame([(7,), (11,), (11,), (None,)], "conv_id long")
    found = prefix_trie(turns.repartition(5), members, band).collect()
    assert sorted(map(tuple, found), key=str) == brute_force(conversations(), [7, 11])


def test_no_conversations(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).collect() == []


def test_long_id_lists_are_hashed_in_order(spark):
    ids = [*range(0, 900_000, 7), 5, 5]
    rows = spark.createDataFrame([(i % 2, i) for i in ids], "side long, id long")
    found = dict(id_list_digests(rows, ["side"], "id", "digest").collect())
    assert found == {s: hashlib.sha256(",".join(str(i) for i in sorted(set(ids)) if i % 2 == s).encode()).hexdigest() for s in (0, 1)}

"""The trie of conversations that begin alike, with totals for every subtree.

A node stands for all conversations that share their first turns. Nodes are
found by hashes of those turns. Totals of subtrees are summed by bands of
``BAND`` depths: within a band every node adds its values to its ancestors
there, so one row becomes at most ``BAND``. The finished totals of the nodes at
which bands begin then go to the band above. Those nodes form a trie of their
own that is ``BAND`` times shallower and is summed the same way, so a
conversation of thousands of turns takes only a few rounds.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridelake.llm.storage import saved
from ridelake.operators.windows import null_safe_join, spark_order, with_range_segment

BAND = 8
NODE = ["depth", "left_hash", "right_hash"]
TOTALS = ["n_leaves", "saved_tokens"]
CHUNK_BITS = 16


def conversation_paths(turns: DataFrame, members: DataFrame | None = None) -> DataFrame:
    """The node that every conversation reaches at every depth, from the root at 0.

    Returns ``conv_id``, the node, its parent's hashes (``left_up``, ``right_up``) and
    ``length``, the characters of its last text. Turns are numbered by segments of
    the whole order, so one very long conversation is spread over many tasks.
    """
    order = [("turn", True, True), ("digest", True, True)]
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.xxhash64(F.coalesce("role", F.lit("")), F.coalesce("text", F.lit("")), F.lit(1)).alias("digest"),
        F.xxhash64(F.lit(2), F.coalesce("text", F.lit("")), F.coalesce("role", F.lit(""))).alias("second"),
        F.length(F.coalesce("text", F.lit(""))).alias("length"))
    turns = saved(with_range_segment(saved(turns, "turns"), ["conv_id"], order, "segment"), "turns")

    def before(value: Column) -> Column:
        """``value`` over all earlier segments of the conversation."""
        return value.over(Window.partitionBy("conv_id").orderBy("segment").rowsBetween(Window.unboundedPreceding, -1))

    own = Window.partitionBy("conv_id", "segment").orderBy(*spark_order(order)).rowsBetween(Window.unboundedPreceding, 0)
    counts = turns.groupBy("conv_id", "segment").agg(F.count("*").alias("rows")).select(
        "conv_id", "segment", F.coalesce(before(F.sum("rows")), F.lit(0)).alias("earlier"))
    numbered = turns.join(counts, ["conv_id", "segment"]).withColumn("depth", F.col("earlier") + F.count("*").over(own))
    # A prefix is told by the exclusive or of its turns' hashes, each taken with its place.
    numbered = saved(numbered.select("conv_id", "segment", "turn", "digest", "depth", "length", F.xxhash64("depth", "digest", "second").alias("left_own"),
                                     F.xxhash64("second", "digest", "depth", F.lit(3)).alias("right_own")), "numbered_turns")
    hashes = numbered.groupBy("conv_id", "segment").agg(F.bit_xor("left_own").alias("left_all"), F.bit_xor("right_own").alias("right_all")).select(
        "conv_id", "segment", *[F.coalesce(before(F.bit_xor(f"{s}_all")), F.lit(0)).alias(f"{s}_before") for s in ("left", "right")])
    paths = numbered.join(hashes, ["conv_id", "segment"])
    for side in ("left", "right"):
        paths = paths.withColumn(f"{side}_hash", F.col(f"{side}_before").bitwiseXOR(F.bit_xor(f"{side}_own").over(own)))
        paths = paths.withColumn(f"{side}_up", F.col(f"{side}_hash").bitwiseXOR(F.col(f"{side}_own")))
    zero = F.lit(0).cast("long")
    known = turns.select("conv_id") if members is None else turns.select("conv_id").union(members.where("conv_id is not null").select("conv_id"))
    roots = known.distinct().select("conv_id", zero.alias("depth"), zero.alias("left_hash"), zero.alias("right_hash"),
                                    F.lit(None).cast("long").alias("left_up"), F.lit(None).cast("long").alias("right_up"), F.lit(0).alias("length"))
    return saved(paths.select(*roots.columns).union(roots), "conversation_paths")


def subtree_totals(values: DataFrame, paths: DataFrame, deepest: int, band: int = BAND) -> DataFrame:
    """``TOTALS`` summed over the subtree of every node.

    ``values`` has a row for each node: its ``depth``, a ``conv_id`` that passes through
    it and its own values. ``paths`` has the node that a conversation reaches at each depth.
    """

    def to_ancestors(values: DataFrame, highest: Column, lowest: Column) -> DataFrame:
        up = values.where(lowest >= 0).select("conv_id", F.explode(F.sequence(highest, lowest)).alias("depth"), *TOTALS)
        up = up.groupBy("conv_id", "depth").agg(*[F.sum(c).alias(c) for c in TOTALS])
        return up.join(paths.select("conv_id", *NODE), ["conv_id", "depth"]).select(*NODE, *TOTALS)

    def summed(parts: DataFrame) -> DataFrame:
        return parts.groupBy(*NODE).agg(*[F.sum(c).alias(c) for c in TOTALS])

    depth = F.col("depth")
    inside = to_ancestors(values, depth - depth % band, depth)
    if deepest < band:
        return summed(inside)
    inside = saved(summed(inside), "band_totals")

    def tops(rows: DataFrame) -> DataFrame:
        return rows.where(depth % band == 0).withColumn("depth", F.floor(depth / band))

    holders = tops(values.select("conv_id", *NODE))  # each band begins at nodes that stand for it above
    totals = subtree_totals(tops(inside).join(holders, NODE), tops(paths), deepest // band, band)
    finished = totals.join(holders, NODE).withColumn("depth", depth * band)
    return summed(inside.union(to_ancestors(finished, depth - band, depth - 1)))


def id_list_digests(rows: DataFrame, keys: list[str], value: str, name: str) -> DataFrame:
    """Per group, the SHA-256 of its distinct whole numbers in order, as text joined by commas.

    A group's numbers are joined in chunks of bounded length by many tasks; the
    chunks then pass through the hash one at a time, so no list is ever held whole.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for *own, text in zip(*(batch[c].to_pylist() for c in [*keys, "ids"])):
                if own == key:
                    state.update(b"," + text.encode())
                    continue
                if state:
                    done.append((*key, state.hexdigest()))
                key, state = own, hashlib.sha256(text.encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*keys, name])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([c]) for c in (*key, state.hexdigest())], [*keys, name])

    ids = F.array_join(F.sort_array(F.collect_set(value)).cast("array<string>"), ",")
    chunks = rows.groupBy(*keys, F.shiftright(value, CHUNK_BITS).alias("chunk")).agg(ids.alias("ids"))
    return (chunks.repartition(*keys).sortWithinPartitions(*keys, "chunk").select(*keys, "ids")
            .mapInArrow(digest, f"{', '.join(f'{k} long' for k in keys)}, {name} string"))


def prefix_trie(turns: DataFrame, members: DataFrame | None = None, band: int = BAND) -> DataFrame:
    """Every node of the trie of conversations, a node for each distinct run of first turns.

    ``turns`` has ``conv_id, turn, role, text``; a conversation's turns follow the order
    of ``turn`` (null first, ties by content). ``members`` may name further conversations,
    which have no turns. Returns whole numbers per node: ``conv_id``, the smallest
    conversation through it (whose turn number ``depth`` is the node's text), ``depth``
    (0 for the root), ``parent_conv_id`` (null for the root), ``n_convs`` through it,
    ``n_children``, ``n_leaves`` below or at it, and ``saved_tokens``, the characters that
    storing each node of its subtree once saves; and ``ends_sha256``, the SHA-256 of the
    comma-joined ids of the conversations that end there.

    A null role or text counts as empty, a repeated row is a turn of its own, and rows
    without ``conv_id`` are left out. No conversations give no rows.
    """
    paths = conversation_paths(turns, members)
    nodes = saved(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), F.max("length").alias("length"),
        F.max("left_up").alias("left_up"), F.max("right_up").alias("right_up")), "trie_nodes")
    up = {"depth": F.col("depth") - 1, "left_hash": F.col("left_up"), "right_hash": F.col("right_up")}
    children = nodes.where("depth > 0").groupBy(*[c.alias(n) for n, c in up.items()]).agg(F.count("*").alias("n_children"))
    nodes = saved(nodes.join(children, NODE, "left").fillna(0, ["n_children"]), "trie_nodes")
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    values = nodes.select("conv_id", *NODE, (F.col("n_children") == 0).cast("long").alias("n_leaves"),
                          ((F.col("n_convs") - 1) * F.col("length")).alias("saved_tokens"))
    totals = subtree_totals(values, paths, deepest, band)

    last = F.max(F.struct(*NODE)).alias("last")
    ends = id_list_digests(paths.groupBy("conv_id").agg(last).select("conv_id", "last.*"), NODE, "conv_id", "ends_sha256")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("left_hash").alias("left_up"), F.col("right_hash").alias("right_up"),
                           F.col("conv_id").alias("parent_conv_id"))
    return (null_safe_join(nodes, parents, ["depth", "left_up", "right_up"], "left").join(totals, NODE).join(ends, NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", *TOTALS,
                    F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))

"""The prefix trie of chat conversations: which openings are shared, and what sharing them saves.

Conversations that start with the same turns share a path from the root. A model that has
read a shared opening once need not read it again for each of them, so every node says how
many conversations pass through it and how much text below it would be read repeatedly.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crowdscore.llm.tables import keep
from crowdscore.llm.tree_totals import subtree_totals

# Conversation ids written into one piece of a node's list of ids span this range.
ID_RANGE = 4096

PREFIX = ("depth", "a", "b")


def in_order(turns: DataFrame) -> DataFrame:
    """conv_id, place (from 1), role and text of every turn; null roles and texts become empty.

    Turns are ordered by `turn`, null first, and where that ties by role and text. A
    conversation is sorted in one task, which spills to disk if it has to.
    """
    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    return rows.where("conv_id is not null").select("conv_id", F.row_number().over(order).alias("place"), "role", "text")


def _prefixes(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per conversation and number of its first turns, from 0.

    (depth, a, b) identifies the sequence of those turns by 128 hashed bits and (a_above,
    b_above) the one that is a turn shorter; bytes is the length of the last text, and
    ends tells whether the conversation has no further turn.
    """
    order = Window.partitionBy("conv_id").orderBy("place")
    hashed = in_order(turns).select(
        "conv_id", "place", F.octet_length("text").alias("bytes"),
        F.xxhash64("place", "role", "text").alias("own_a"), F.xxhash64(F.lit(1), "text", "place", "role").alias("own_b"),
    )
    deeper = hashed.select(
        "conv_id", F.col("place").alias("depth"), "bytes",
        F.bit_xor("own_a").over(order).alias("a"), F.bit_xor("own_b").over(order).alias("b"), "own_a", "own_b",
        F.lead("place").over(order).isNull().alias("ends"),
    )
    zero = F.lit(0).cast("long")
    with_turns = deeper.where("depth = 1").select("conv_id", F.lit(False).alias("more"))
    roots = conversations.select("conv_id").where("conv_id is not null").distinct().join(with_turns, "conv_id", "left").select(
        "conv_id", F.lit(0).alias("depth"), F.lit(0).alias("bytes"), zero.alias("a"), zero.alias("b"),
        F.lit(None).cast("long").alias("a_above"), F.lit(None).cast("long").alias("b_above"), F.col("more").isNull().alias("ends"),
    )
    above = {f"{x}_above": F.col(x).bitwiseXOR(F.col(f"own_{x}")) for x in ("a", "b")}
    return keep(roots.unionByName(deeper.withColumns(above).drop("own_a", "own_b")), "prefixes")


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's pieces joined by commas; a node's pieces come one after the other."""
    node, digest = None, None
    for batch in batches:
        found = []
        for *now, ids in zip(*(batch.column(c).to_pylist() for c in (*PREFIX, "ids"))):
            if now == node:
                digest.update(b",")
            else:
                if node is not None:
                    found.append((*node, digest.hexdigest()))
                node, digest = now, hashlib.sha256()
            digest.update(ids.encode())
        yield _digest_rows(found)
    if node is not None:
        yield _digest_rows([(*node, digest.hexdigest())])


def _digest_rows(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"depth": pa.int32(), "a": pa.int64(), "b": pa.int64(), "ends_sha256": pa.string()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], t) for i, t in enumerate(kinds.values())], names=list(kinds))


def _ends(prefixes: DataFrame) -> DataFrame:
    """Per node at which conversations end, the SHA-256 of their ids, ascending and joined by commas.

    Ids are joined in pieces of a bounded range first. One task then reads a node's pieces
    in order and holds one of them at a time.
    """
    pieces = (
        prefixes.where("ends")
        .groupBy(*PREFIX, F.floor(F.col("conv_id") / ID_RANGE).alias("piece"))
        .agg(F.array_join(F.transform(F.sort_array(F.collect_list("conv_id")), lambda c: c.cast("string")), ",").alias("ids"))
    )
    ordered = pieces.repartition(*PREFIX).sortWithinPartitions(*PREFIX, "piece")
    return ordered.mapInArrow(_digests, "depth int, a long, b long, ends_sha256 string")


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct sequence of first turns (role and text), the empty one included.

    turns: conv_id, turn, role, text, ordered as in_order does; repeated rows are turns of
    their own, rows without conv_id and other columns are ignored. conversations (conv_id)
    adds conversations without turns, which only the root has. Columns: conv_id (the
    smallest that starts this way), depth (number of turns), parent_conv_id (null for the
    root), n_convs, n_children, n_leaves (nodes without children in the subtree, the node
    itself included), saved_tokens (over the subtree, the bytes of each node's last text
    times its conversations but one) and ends_sha256 (of the ids of conversations that end
    here, ascending, joined by commas). Without conversations there is no row.
    """
    prefixes = _prefixes(turns, turns if conversations is None else conversations)
    nodes = keep(
        prefixes.groupBy(*PREFIX).agg(
            F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
            *(F.first(c).alias(c) for c in ("bytes", "a_above", "b_above")),
        ),
        "nodes",
    )
    upper = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("a_above"), F.col("b").alias("b_above"), F.col("conv_id").alias("parent_conv_id"))
    tied = keep(nodes.join(upper, ["depth", "a_above", "b_above"], "left"), "tied-nodes")
    # A node is named by its smallest conversation and its depth.
    parent = F.when(F.col("parent_conv_id").isNotNull(), _name(F.col("parent_conv_id"), F.col("depth") - 1))
    named = tied.withColumn("node", _name(F.col("conv_id"), F.col("depth"))).withColumn("parent", parent)
    children = named.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(F.count("*").alias("n_children"))
    tree = keep(
        named.join(children, "node", "left").withColumns(
            {
                "n_children": F.coalesce("n_children", F.lit(0).cast("long")),
                "n_leaves": F.col("n_children").isNull().cast("long"),
                "saved_tokens": ((F.col("n_convs") - 1) * F.col("bytes")).cast("long"),
            }
        ),
        "tree",
    )
    totals = subtree_totals(tree, "n_leaves", "saved_tokens")
    nothing = hashlib.sha256(b"").hexdigest()
    return (
        tree.drop("n_leaves", "saved_tokens")
        .join(totals, "node")
        .join(_ends(prefixes), list(PREFIX), "left")
        .select(
            "conv_id", F.col("depth").cast("long").alias("depth"), "parent_conv_id", "n_convs", "n_children", "n_leaves",
            "saved_tokens", F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
        )
    )


def _name(conv_id: Column, depth: Column) -> Column:
    return F.struct(conv_id.alias("conv_id"), depth.alias("depth"))

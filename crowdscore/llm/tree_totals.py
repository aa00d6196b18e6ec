"""Totals of every subtree of a forest, by parallel tree contraction.

Each round first rakes: all leaves leave the tree, and their totals go to their parents.
Then it compresses: nodes with a single child are taken out of their chain, at least every
other one, and their child is tied to the node above. A forest of n nodes is gone after a
number of rounds logarithmic in n, whether it is flat, deep or both. What was taken out of
chains is put back in reverse order, when the totals below it are known.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdscore.llm.tables import keep


def _rake(live: DataFrame, values: tuple[str, ...], number: int) -> tuple[DataFrame, DataFrame]:
    """The leaves with their totals, and the other nodes with what their leaves added."""
    inner = keep(live.where("parent is not null").select(F.col("parent").alias("node")).distinct(), f"inner-{number}")
    leaves = keep(live.join(inner, "node", "left_anti"), f"leaves-{number}")
    gains = leaves.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        *(F.sum(F.col(v) + F.col(f"{v}_up")).alias(f"{v}_gain") for v in values)
    )
    rest = live.join(inner, "node", "left_semi").join(gains, "node", "left")
    grown = {v: F.col(v) + F.coalesce(f"{v}_gain", F.lit(0)) for v in values}
    return leaves, keep(rest.withColumns(grown).select(live.columns), f"raked-{number}")


def _compress(live: DataFrame, values: tuple[str, ...], number: int) -> tuple[DataFrame, DataFrame]:
    """Nodes taken out of chains, each with its child and what its total has besides the child's; and the rest."""
    chains = live.where("parent is not null").groupBy(F.col("parent").alias("node")).agg(
        F.count("*").alias("children"), F.min(F.struct("node", "depth")).alias("child")
    )
    # Along a chain, bit by bit of the depth says who leaves. Neighbours never leave together.
    bit = F.lit(1 << (number % 31))
    leaves_chain = (F.col("depth").bitwiseAND(bit) != 0) & (F.col("child.depth").bitwiseAND(bit) == 0)
    out = keep(
        live.join(chains.where("children = 1"), "node")
        .where(leaves_chain)
        .select(
            F.col("node").alias("out"), F.col("child.node").alias("node"), F.col("parent").alias("above"),
            *(F.col(v).alias(f"{v}_out") for v in values), *(F.col(f"{v}_up").alias(f"{v}_out_up") for v in values),
        ),
        f"out-{number}",
    )
    joined = live.join(out.select(F.col("out").alias("node")), "node", "left_anti").join(out, "node", "left")
    moved = F.col("out").isNotNull()
    ups = {f"{v}_up": F.when(moved, F.col(f"{v}_up") + F.col(f"{v}_out") + F.col(f"{v}_out_up")).otherwise(F.col(f"{v}_up")) for v in values}
    besides = [(F.col(f"{v}_out") + F.col(f"{v}_up")).alias(v) for v in values]
    taken = live.join(out, "node").select(F.col("out"), "node", *besides)
    rest = joined.withColumns(ups | {"parent": F.when(moved, F.col("above")).otherwise(F.col("parent"))})
    return keep(taken, f"taken-{number}"), keep(rest.select(live.columns), f"live-{number}")


def subtree_totals(tree: DataFrame, *values: str) -> DataFrame:
    """node and, for each value column, its sum over the node and everything below it.

    tree: node (unique, of any type that can be compared), parent (null at a root), depth
    (an int, larger than the parent's) and the value columns (long, not null). A parent may
    have any number of children: their totals are added up before they move.
    """
    live = keep(tree.select("node", "parent", "depth", *values, *(F.lit(0).cast("long").alias(f"{v}_up") for v in values)), "live")
    known, chains, number = [], [], 0
    while not live.isEmpty():
        leaves, live = _rake(live, values, number)
        known.append(leaves.select("node", *values))
        taken, live = _compress(live, values, number)
        chains.append(taken)
        number += 1
    for taken in reversed(chains):
        below = reduce(DataFrame.unionByName, known).select("node", *(F.col(v).alias(f"{v}_below") for v in values))
        full = taken.join(below, "node").select(F.col("out").alias("node"), *((F.col(v) + F.col(f"{v}_below")).alias(v) for v in values))
        known.append(keep(full, "put-back"))
    return reduce(DataFrame.unionByName, known) if known else tree.select("node", *values)

"""The co-mention graph of players: PageRank centrality and clusters of frequent joint mentions.

Tweets are reduced to their set of mentioned records, and identical sets are
counted once with a multiplicity, so pairs are made of distinct sets rather than of
tweets. Both iterations run distributed over the weighted pairs, with checkpoints in
the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdscore.operators.attribute import alias_table, mention_join
from crowdscore.session import bounded_broadcast, checkpoint_root


def mention_sets(tweets: DataFrame, roster: DataFrame) -> DataFrame:
    """Distinct sets of surname owners named together (2+ records), with how many tweets name each set.

    Columns: members (sorted array of pos), mult.
    """
    aliases = alias_table(roster).where(F.col("tier") == "surname")
    owners = aliases.groupBy("alias").agg(F.min("pos").alias("owner"))
    owned = aliases.join(owners, "alias").where(F.col("pos") == F.col("owner")).drop("owner")
    m = mention_join(tweets, bounded_broadcast(owned), keep=())
    per_tweet = m.groupBy("line_id").agg(F.array_sort(F.collect_set("pos")).alias("members"))
    return per_tweet.where(F.size("members") >= 2).groupBy("members").agg(F.count(F.lit(1)).alias("mult"))


def _membership(sets: DataFrame) -> DataFrame:
    s = sets.select(F.xxhash64("members").alias("set_id"), "members", "mult", F.size("members").alias("k"))
    return s.select("set_id", "mult", "k", F.explode("members").alias("pos"))


# Steps of the PageRank iteration between two checkpoints.
STEPS_PER_CHECKPOINT = 5


def comention_pagerank(
    sets: DataFrame, roster: DataFrame, damping: float = 0.85, tol: float = 1e-12, max_steps: int = 500
) -> DataFrame:
    """PageRank over the weighted co-mention graph: one row per record with an edge (pos, player, score).

    Joint mentions go both ways, so the iteration has real eigenvalues within +-damping and
    Chebyshev acceleration applies: each step also uses the scores before the last ones, and
    some 50 steps do what plain iteration needs 170 for. Raises if scores still change by
    tol or more after max_steps.
    """
    spark = sets.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    weights = comention_weights(sets).checkpoint()
    both = weights.unionByName(weights.select(F.col("b").alias("a"), F.col("a").alias("b"), "w"))
    out = both.groupBy("a").agg(F.sum("w").alias("out")).checkpoint()
    n = out.count()
    if n == 0:
        return spark.createDataFrame([], "pos int, player string, score double")
    # Each node also has an edge to itself that carries its own scores to the next step.
    edges = (
        both.join(out, "a").select("a", "b", (F.col("w") / F.col("out")).alias("share"), F.lit(0.0).alias("own"))
        .unionByName(out.select("a", F.col("a").alias("b"), F.lit(0.0).alias("share"), F.lit(1.0).alias("own")))
        .repartition("a").checkpoint()
    )
    scores = out.select(F.col("a").alias("pos"), F.lit(1.0 / n).alias("now"), F.lit(0.0).alias("before"))
    pull = 1.0
    for step in range(1, max_steps + 1):
        sums = edges.join(scores, F.col("a") == F.col("pos")).groupBy("b").agg(
            F.sum(F.col("share") * F.col("now")).alias("inflow"),
            F.sum(F.col("own") * F.col("now")).alias("now"),
            F.sum(F.col("own") * F.col("before")).alias("before"),
        )
        plain = F.lit((1.0 - damping) / n) + F.lit(damping) * F.col("inflow")
        scores = sums.select(
            F.col("b").alias("pos"),
            (F.lit(pull) * (plain - F.col("before")) + F.col("before")).alias("now"),
            F.col("now").alias("before"),
        )
        pull = 1 / (1 - damping**2 / 2) if step == 1 else 1 / (1 - damping**2 * pull / 4)
        if step % STEPS_PER_CHECKPOINT == 0:
            scores = scores.checkpoint()
            if scores.agg(F.max(F.abs(F.col("now") - F.col("before")))).first()[0] < tol:
                return scores.join(roster.select("pos", "player"), "pos").select(
                    F.col("pos").cast("int"), "player", F.col("now").alias("score")
                )
    raise RuntimeError(f"PageRank has not converged after {max_steps} steps")


def comention_weights(sets: DataFrame) -> DataFrame:
    """w(a, b) for a < b: tweets naming both, from pairs of each distinct set times its multiplicity."""
    mem = _membership(sets)
    a = mem.select("set_id", "mult", F.col("pos").alias("a"))
    b = mem.select("set_id", F.col("pos").alias("b"))
    return a.join(b, "set_id").where(F.col("a") < F.col("b")).groupBy("a", "b").agg(F.sum("mult").alias("w"))


def comention_components(sets: DataFrame, min_weight: int = 5) -> DataFrame:
    """Connected components of records linked by at least min_weight joint mentions.

    Label propagation: every node takes the smallest label among itself and its
    neighbours until nothing changes; the label is then the smallest pos of the
    component.
    """
    spark = sets.sparkSession
    spark.sparkContext.setCheckpointDir(checkpoint_root(spark))
    links = comention_weights(sets).where(F.col("w") >= min_weight).select("a", "b")
    edges = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).checkpoint()
    labels = edges.select(F.col("a").alias("pos")).distinct().select("pos", F.col("pos").alias("label")).checkpoint()
    changed = 1
    while changed:
        offers = edges.join(labels.withColumnRenamed("pos", "b").withColumnRenamed("label", "l"), "b").select(
            F.col("a").alias("pos"), "l"
        )
        new = labels.join(offers.groupBy("pos").agg(F.min("l").alias("m")), "pos", "left").select(
            "pos", F.least("label", F.coalesce("m", "label")).alias("label")
        ).checkpoint()
        changed = new.join(labels.withColumnRenamed("label", "old"), "pos").where(F.col("label") != F.col("old")).count()
        labels = new
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "label").select(
        F.col("pos").cast("int"), F.col("label").cast("int").alias("component"), F.col("size").cast("bigint")
    )

"""Hand labels: one usable label per annotator, line verdicts, detector agreement and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def usable_labels(labels: DataFrame) -> DataFrame:
    """Per line and annotator the label of their latest labelling; dropped if that moment disagrees."""
    known = labels.where(F.col("is_goal").isNotNull())
    w = Window.partitionBy("line_id", "annotator")
    latest = known.select("*", F.max("labeled_at").over(w).alias("last")).where(F.col("labeled_at") == F.col("last"))
    per = latest.groupBy("line_id", "annotator").agg(
        F.min(F.col("is_goal").cast("int")).alias("lo"), F.max(F.col("is_goal").cast("int")).alias("hi")
    )
    return per.where(F.col("lo") == F.col("hi")).select("line_id", "annotator", (F.col("lo") == 1).alias("is_goal"))


def line_votes(usable: DataFrame) -> DataFrame:
    """Per labelled line: annotators, yes and no counts."""
    return usable.groupBy("line_id").agg(
        F.count(F.lit(1)).alias("annotators"),
        F.count(F.when(F.col("is_goal"), 1)).alias("yes"),
        F.count(F.when(~F.col("is_goal"), 1)).alias("no"),
    )


def line_verdicts(usable: DataFrame) -> DataFrame:
    """Majority label per line; even splits have no verdict."""
    v = line_votes(usable)
    return v.where(F.col("yes") != F.col("no")).select("line_id", (F.col("yes") > F.col("no")).alias("verdict"))


def label_conflicts(usable: DataFrame) -> DataFrame:
    """Lines whose usable labels include both true and false."""
    v = line_votes(usable)
    return v.where((F.col("yes") > 0) & (F.col("no") > 0)).select("line_id", "annotators", "yes", "no")


def detector_label_agreement(verdicts: DataFrame, predicted_line_ids: DataFrame) -> DataFrame:
    """Confusion counts, precision and recall of the detector against line verdicts."""
    p = predicted_line_ids.select("line_id", F.lit(True).alias("pred")).distinct()
    j = verdicts.join(p, "line_id", "left").select("verdict", F.coalesce("pred", F.lit(False)).alias("pred"))
    c = j.agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("verdict") & F.col("pred"), 1)).alias("tp"),
        F.count(F.when(~F.col("verdict") & F.col("pred"), 1)).alias("fp"),
        F.count(F.when(F.col("verdict") & ~F.col("pred"), 1)).alias("fn"),
        F.count(F.when(~F.col("verdict") & ~F.col("pred"), 1)).alias("tn"),
    )
    return c.select(
        "lines", "tp", "fp", "fn", "tn",
        F.when((F.col("tp") + F.col("fp")) > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).cast("double").alias("precision"),
        F.when((F.col("tp") + F.col("fn")) > 0, F.col("tp") / (F.col("tp") + F.col("fn"))).cast("double").alias("recall"),
    )

"""A learned goal-tweet detector trained on hand labels with Spark ML.

Features are the detector's own two rules (goal word, scoreline) plus hashed word
and character-bigram counts of the lower-cased text. Candidate feature sets are
compared by 5-fold cross-validation (folds by a hash of line_id, so every line is
predicted by a model not trained on it); the best one is refit on all labelled
lines and scores every tweet.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.text import flatten_newlines, has_goal_word, has_scoreline

FOLDS = 5


@dataclass
class ClassifierResult:
    scores: DataFrame
    cv_accuracy: float
    rule_accuracy: float
    feature_set: str
    model_path: str | None


def with_features(tweets: DataFrame) -> DataFrame:
    flat = flatten_newlines(F.col("text"))
    return tweets.select(
        "line_id",
        F.lower(flat).alias("low"),
        has_goal_word(flat).cast("double").alias("rule_word"),
        has_scoreline(flat).cast("double").alias("rule_score"),
    )


def _featurizer(feature_set: str) -> Pipeline:
    """Stateless feature stages (tokenize, hash, assemble); they need no fitting."""
    stages = []
    inputs = ["rule_word", "rule_score"]
    if feature_set == "rules+text":
        stages += [
            RegexTokenizer(inputCol="low", outputCol="words", pattern=r"[^\p{L}\p{Nd}_]+", minTokenLength=1),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 12),
        ]
        inputs.append("tf")
    stages.append(VectorAssembler(inputCols=inputs, outputCol="features"))
    return Pipeline(stages=stages)


ROWS_PER_TRAINING_PARTITION = 50_000


def _sized(df: DataFrame, rows: int) -> DataFrame:
    """About ROWS_PER_TRAINING_PARTITION rows per partition: iterative training runs one
    job per iteration, so a small label set is best trained in few tasks."""
    parts = max(1, min(df.sparkSession.sparkContext.defaultParallelism, rows // ROWS_PER_TRAINING_PARTITION + 1))
    return df.coalesce(parts)


def _learner(reg: float) -> LogisticRegression:
    return LogisticRegression(featuresCol="features", labelCol="label", regParam=reg, maxIter=20)


def _accuracy(pred: DataFrame) -> float:
    r = pred.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return float(r) if r is not None else 0.0


def train_and_score(tweets: DataFrame, verdicts: DataFrame, model_path: str | None = None, reg: float = 0.05) -> ClassifierResult:
    """Cross-validate, refit the best feature set on all labels, and score every tweet.

    tweets: (line_id, text); verdicts: (line_id, verdict boolean). The labelled
    lines are a small sample of the corpus; features are computed once per set.
    """
    feats = with_features(tweets)
    labelled_base = feats.join(verdicts, "line_id").select(
        "*", F.col("verdict").cast("double").alias("label"), F.pmod(F.xxhash64("line_id"), F.lit(FOLDS)).alias("fold")
    ).cache()
    n_labelled = labelled_base.count()
    if labelled_base.select("label").distinct().count() < 2:
        raise ValueError("labels of both classes are needed to train")
    rule_acc = _accuracy(labelled_base.select(
        "label", ((F.col("rule_word") + F.col("rule_score")) > 0).cast("double").alias("prediction")
    ))
    best_set, best_acc = "rules", -1.0
    for feature_set in ("rules", "rules+text"):
        featurizer = _featurizer(feature_set).fit(labelled_base)
        labelled = _sized(featurizer.transform(labelled_base).select("line_id", "label", "fold", "features"), n_labelled).cache()
        preds = None
        for k in range(FOLDS):
            train = labelled.where(F.col("fold") != k)
            if train.select("label").distinct().count() < 2:
                continue
            p = _learner(reg).fit(train).transform(labelled.where(F.col("fold") == k)).select("label", "prediction")
            preds = p if preds is None else preds.unionByName(p)
        acc = _accuracy(preds) if preds is not None else -1.0
        labelled.unpersist()
        if acc > best_acc:
            best_set, best_acc = feature_set, acc
    model: PipelineModel = Pipeline(stages=[*_featurizer(best_set).getStages(), _learner(reg)]).fit(_sized(labelled_base, n_labelled))
    if model_path:
        model.write().save(model_path)
    scored = model.transform(feats).select(
        "line_id", vector_to_array("probability").getItem(1).alias("p_goal")
    ).select("line_id", "p_goal", (F.col("p_goal") >= 0.5).alias("is_goal"))
    labelled_base.unpersist()
    return ClassifierResult(scored, best_acc, rule_acc, best_set, model_path)


def write_report(spark, result: ClassifierResult, path: str) -> None:
    """Save the cross-validated accuracy next to the keyword rule's accuracy on the same lines."""
    spark.createDataFrame(
        [(result.feature_set, result.cv_accuracy, result.rule_accuracy, result.model_path)],
        "feature_set string, cv_accuracy double, rule_accuracy double, model_path string",
    ).coalesce(1).write.mode("errorifexists").parquet(path)

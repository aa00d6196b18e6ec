"""Saved scorer runs: newest-line-wins merge into a bucket-keyed table, and disagreements."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.patterns import MIN_VOTES
from crowdscore.operators.attribute import attribute_scorers
from crowdscore.sources.stage_files import scan_stage_tsv, split_stage_line


def valid_scorer_lines(lines: DataFrame) -> DataFrame:
    """Scorer lines with a TAB and a non-empty second field: bucket_key, scorer, run, modified_at, line_id."""
    key, val = split_stage_line(F.col("value"))
    run = F.regexp_extract(F.col("source_file"), r"\A(.*?)/goal_scorer_definer_output", 1)
    return lines.where(F.instr(F.col("value"), "\t") > 0).select(
        key.alias("bucket_key"), val.alias("scorer"), run.alias("run"), "modified_at", "line_id"
    ).where(F.col("scorer") != "")


def newest_per_bucket(rows: DataFrame) -> DataFrame:
    """Per bucket the row with the latest modified_at, ties to the largest line_id.

    max over (modified_at, line_id) is associative and commutative, so merging runs
    in any grouping or order, or merging one twice, gives the same table.
    """
    best = F.max(F.struct("modified_at", "line_id", "scorer")).alias("b")
    return rows.groupBy("bucket_key").agg(best).select(
        "bucket_key", "b.scorer", "b.modified_at", "b.line_id"
    )


def merge_runs(stored: DataFrame | None, new_lines: DataFrame) -> DataFrame:
    """Upsert: the stored table (bucket_key, scorer, modified_at, line_id) merged with new lines."""
    incoming = valid_scorer_lines(new_lines).select("bucket_key", "scorer", "modified_at", "line_id")
    rows = incoming if stored is None else stored.unionByName(incoming)
    return newest_per_bucket(rows)


def scorer_run_disagreement(lines: DataFrame) -> DataFrame:
    """Buckets whose valid saved lines name at least two distinct scorers.

    Lines are reduced to distinct (bucket, run, scorer) before grouping, so a
    bucket's group holds at most runs x distinct names.
    """
    v = valid_scorer_lines(lines).select("bucket_key", "run", "scorer").distinct()
    agg = v.groupBy("bucket_key").agg(
        F.countDistinct("run").alias("runs"),
        F.countDistinct("scorer").alias("scorers"),
        F.array_sort(F.collect_set("scorer")).alias("names"),
    )
    return agg.where(F.col("scorers") >= 2)


def _of_runs(lines: DataFrame, folder: str) -> DataFrame:
    """The lines that a run saved in its folder of that name, with the run's own folder as `run`."""
    inside = lines.where(F.contains("source_file", F.lit(f"/{folder}")))
    return inside.withColumn("run", F.substring_index("source_file", f"/{folder}", 1))


def audit_saved_runs(goal_lines: DataFrame, scorer_lines: DataFrame, roster: DataFrame, min_votes: int = MIN_VOTES) -> DataFrame:
    """Every run's saved scorers next to a recount of its saved goal tweets: run, bucket_key, saved, recount, verdict.

    verdict is `same`, `different`, `not_saved` (the run has votes but no scorer for the
    bucket) or `no_votes` (a scorer but no votes). Names must be equal to the letter. Lines
    outside the runs' folders are left out.
    """
    goals = _of_runs(goal_lines, "goal_definer_output")
    texts = scan_stage_tsv(goals, "run").withColumnRenamed("value", "text")
    recount = attribute_scorers(texts, roster, min_votes, keep=("run", "bucket_key")).select("run", "bucket_key", F.col("scorer").alias("recount"))
    newest = F.max(F.struct("modified_at", "line_id", "scorer")).getField("scorer").alias("saved")
    saved = valid_scorer_lines(_of_runs(scorer_lines, "goal_scorer_definer_output")).groupBy("run", "bucket_key").agg(newest)
    verdict = (
        F.when(F.col("saved").isNull(), "not_saved").when(F.col("recount").isNull(), "no_votes")
        .when(F.col("saved") == F.col("recount"), "same").otherwise("different")
    )
    return saved.join(recount, ["run", "bucket_key"], "full").select("run", "bucket_key", "saved", "recount", verdict.alias("verdict"))


_VALID_SCORER_LINES_SQL = """
WITH v AS (
  SELECT split_part(value, chr(9), 1) AS bucket_key,
         split_part(value, chr(9), 2) AS scorer,
         regexp_extract(source_file, '^(.*)/goal_scorer_definer_output', 1) AS run,
         modified_at, line_id
  FROM scorer_lines
  WHERE strpos(value, chr(9)) > 0 AND split_part(value, chr(9), 2) <> '')
"""

# Reference SQL (DuckDB): the newest valid line per bucket.
MERGE_SCORER_RUNS_SQL = _VALID_SCORER_LINES_SQL + """
SELECT bucket_key, scorer, modified_at, line_id FROM (
  SELECT *, row_number() OVER (PARTITION BY bucket_key ORDER BY modified_at DESC, line_id DESC) AS rn FROM v)
WHERE rn = 1
"""

# Reference SQL (DuckDB): buckets whose valid lines name two or more scorers.
SCORER_RUN_DISAGREEMENT_SQL = _VALID_SCORER_LINES_SQL + """
SELECT bucket_key, CAST(count(DISTINCT run) AS BIGINT) AS runs,
       CAST(count(DISTINCT scorer) AS BIGINT) AS scorers, list_sort(list(DISTINCT scorer)) AS names
FROM v GROUP BY bucket_key HAVING count(DISTINCT scorer) >= 2
"""

"""Raw collected lines: from a lines table filtered by file globs, or from text files."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DEFAULT_GLOBS = ("collect/**",)


def glob_to_regex(glob: str) -> str:
    """Translate a path glob to an anchored regex: '**' crosses folders, '*' and '?' do not."""
    out = []
    i = 0
    while i < len(glob):
        c = glob[i]
        if glob.startswith("**", i):
            out.append(".*")
            i += 2
            continue
        if c == "*":
            out.append("[^/]*")
        elif c == "?":
            out.append("[^/]")
        else:
            out.append(re.escape(c))
        i += 1
    return r"\A" + "".join(out) + r"\z"


def scan_tweet_lines(lines: DataFrame, globs: Sequence[str] = DEFAULT_GLOBS) -> DataFrame:
    """Lines whose source file matches any of the globs, each once, values untouched.

    One filter with the patterns OR-ed, so a line matching several globs stays one row
    and the predicate runs inside the scan's code-generated stage.
    """
    if isinstance(globs, str):
        globs = [globs]
    if not globs:
        raise ValueError("at least one glob is needed")
    cond = None
    for g in globs:
        c = F.col("source_file").rlike(glob_to_regex(g))
        cond = c if cond is None else (cond | c)
    return lines.where(cond).select("line_id", "source_file", "value")


def read_line_files(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """Read text files, folders or globs as one bag of lines with their origin file.

    line_id is unique within the read; file splits are fixed for a given input, so a
    retried task numbers its lines the same way.
    """
    if isinstance(paths, str):
        paths = [paths]
    df = spark.read.text(list(paths)).select(
        F.col("value"),
        F.col("_metadata.file_path").alias("source_file"),
    )
    return df.withColumn("line_id", F.monotonically_increasing_id()).select(
        "line_id", "source_file", "value"
    )

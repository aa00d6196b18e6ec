"""Decoding collected lines: tweets, typed nested columns, rejects and member profiles.

Each line is parsed once into a VARIANT behind a generator, so later filters on the
decoded columns cannot be pushed below the parse and copy it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.dates import parse_created_at
from crowdscore.functions.json import (
    allow_duplicate_keys,
    first_value,
    integer_member,
    is_object,
    is_one_object,
    is_strict_json,
    json_type,
    number_member,
    parse_members,
    string_member,
    wrapped_parse,
)

REASONS = ("malformed", "not_object", "no_text", "bad_date", "ok")


def _parse_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Add `parsed`, the wrapped parse of each line, and `shape` ('malformed', 'not_object' or 'object').

    Both are projected once behind generators, so the later tests on them reuse one
    value instead of repeating the parse in every branch.
    """
    allow_duplicate_keys(lines.sparkSession)
    cols = ["line_id", *keep]
    w = F.col("parsed")
    shape = F.when(is_strict_json(w), F.when(is_object(w, "$[0]"), "object").otherwise("not_object")).otherwise("malformed")
    parsed = lines.select(*cols, F.inline(F.array(F.struct(wrapped_parse(F.col("value")).alias("parsed")))))
    return parsed.select(*cols, "parsed", F.inline(F.array(F.struct(shape.alias("shape")))))


def _doc() -> Column:
    """The parsed object of a line from _parse_lines; null for other lines."""
    return F.when(F.col("shape") == "object", first_value(F.col("parsed"))).alias("doc")


def decode_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Add `doc`, the parsed object of each line (null unless the line is a strict JSON object),
    and `shape` ('malformed', 'not_object' or 'object')."""
    return _parse_lines(lines, *keep).select("line_id", *keep, "shape", F.inline(F.array(F.struct(_doc()))))


def classify_lines(lines: DataFrame, *keep: str) -> DataFrame:
    """Every line with its first rejection reason ('ok' for a usable, dated tweet),
    plus text, created_at and created for the tweets."""
    # Read from the whole parse: copying the object out of it costs as much as parsing, and
    # is left out where nobody reads `doc`.
    member = lambda name: F.when(F.col("shape") == "object", string_member(F.col("parsed"), f"$[0].{name}")).alias(name)
    members = _parse_lines(lines, *keep).select("line_id", *keep, "shape", _doc(), member("text"), member("created_at"))
    fields = F.struct(
        F.col("text").alias("text"),
        F.col("created_at").alias("created_at"),
        parse_created_at(F.col("created_at")).alias("created"),
    )
    step = members.select("line_id", *keep, "shape", "doc", F.inline(F.array(fields)))
    reason = (
        F.when(F.col("shape") != "object", F.col("shape"))
        .when(F.col("text").isNull(), "no_text")
        .when(F.col("created").isNull(), "bad_date")
        .otherwise("ok")
    )
    return step.select("*", reason.alias("reason"))


def dated_tweets(lines: DataFrame, *keep: str) -> DataFrame:
    """The lines that classify_lines calls 'ok', with text and created.

    Two members of each line are read, and no value is built of all the others.
    """
    allow_duplicate_keys(lines.sparkSession)
    cols = ["line_id", *keep]
    read = F.struct(parse_members(F.col("value"), "text", "created_at").alias("members"))
    objects = lines.select(*cols, F.inline(F.array(read))).where(is_one_object(F.col("members"), "text"))
    member = lambda name: string_member(F.col("members")[0][name], "$").alias(name)
    texts = objects.select(*cols, member("text"), member("created_at"))
    dated = texts.select(*cols, "text", F.inline(F.array(F.struct(parse_created_at(F.col("created_at")).alias("created")))))
    return dated.where(F.col("text").isNotNull() & F.col("created").isNotNull())


def parse_tweets(lines: DataFrame, *keep: str) -> DataFrame:
    """Lines that are strict JSON objects with a string text: line_id, text, created_at.

    created_at is the string member or null. Dates are not checked here.
    """
    c = classify_lines(lines, *keep)
    return c.where(F.col("reason").isin("bad_date", "ok")).select(
        "line_id", *keep, "text", "created_at", "created"
    )


def json_extract_nested(lines: DataFrame) -> DataFrame:
    """Typed columns of every strict JSON object line; a member of the wrong type is null."""
    d = decode_lines(lines).where(F.col("doc").isNotNull())
    doc = F.col("doc")
    hashtags_raw = F.try_variant_get(doc, "$.entities.hashtags", "array<variant>")
    hashtags = F.filter(
        F.transform(hashtags_raw, lambda h: string_member(h, "$.text")),
        lambda t: t.isNotNull(),
    )
    is_point = string_member(doc, "$.coordinates.type") == "Point"
    return d.select(
        "line_id",
        string_member(doc, "$.id_str").alias("id_str"),
        string_member(doc, "$.user.id_str").alias("user_id"),
        string_member(doc, "$.user.screen_name").alias("screen_name"),
        integer_member(doc, "$.user.followers_count").alias("followers"),
        string_member(doc, "$.lang").alias("lang"),
        hashtags.alias("hashtags"),
        string_member(doc, "$.retweeted_status.id_str").alias("retweet_of"),
        F.when(is_point, number_member(doc, "$.coordinates.coordinates[0]")).alias("lon"),
        F.when(is_point, number_member(doc, "$.coordinates.coordinates[1]")).alias("lat"),
    )


def json_member_profile(lines: DataFrame) -> DataFrame:
    """Per top-level member name and JSON type, the number of objects having it."""
    d = decode_lines(lines).where(F.col("doc").isNotNull())
    members = d.select(
        F.explode(F.try_variant_get(F.col("doc"), "$", "map<string,variant>")).alias("member", "v")
    )
    typed = members.select("member", json_type(F.col("v")).alias("json_type"))
    return typed.groupBy("member", "json_type").agg(F.count(F.lit(1)).alias("objects"))


def reject_report_counts(classified: DataFrame) -> DataFrame:
    """Lines per reason, all five reasons present (zeros included)."""
    counts = classified.groupBy("reason").agg(F.count(F.lit(1)).alias("lines"))
    spark = classified.sparkSession
    reasons = spark.createDataFrame([(r, i) for i, r in enumerate(REASONS)], "reason string, ord int")
    return (
        F.broadcast(reasons)
        .join(counts, "reason", "left")
        .select("reason", F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"), "ord")
        .orderBy("ord")
        .drop("ord")
    )


class RejectedLine(ValueError):
    """Raised in fail-fast mode on the first line that is not a usable tweet."""


def json_reject_report(lines: DataFrame, fail_fast: bool = False) -> DataFrame:
    """Count lines by rejection reason; with fail_fast, raise on the first rejected line."""
    c = classify_lines(lines, "value").select("line_id", "value", "reason")
    if fail_fast:
        bad = c.where(F.col("reason") != "ok").select("line_id", "reason").limit(1).collect()
        if bad:
            raise RejectedLine(f"line {bad[0]['line_id']} rejected: {bad[0]['reason']}")
    return reject_report_counts(c)


def reject_quarantine(lines: DataFrame) -> DataFrame:
    """Every unusable line with its reason, origin and value unchanged."""
    c = classify_lines(lines, "source_file", "value")
    return c.where(F.col("reason") != "ok").select("line_id", "source_file", "reason", "value")

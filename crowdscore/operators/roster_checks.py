"""Roster audits: record problems, alias ownership and shadowing, revisions, unreachable records."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdscore.operators.attribute import alias_table, mention_join, pick_votes
from crowdscore.sources.roster import roster_name_parts, roster_records


def roster_validation(roster_files: DataFrame) -> DataFrame:
    """One row per record and problem: blank, field_count, padded, duplicate_name."""
    recs = roster_records(roster_files.select("roster_id", "content"))
    blank = F.col("record").rlike(r"\A\s*\z")
    fields = F.split(F.col("record"), ";")
    padded = F.exists(fields, lambda f: f.rlike(r"\A\s|\s\z|  "))
    name = F.regexp_replace(fields.getItem(0), r"\A\s+|\s+\z", "")
    w = Window.partitionBy("roster_id", "name").orderBy("line_no")
    nonblank = recs.where(~blank).select("roster_id", "line_no", "record", name.alias("name"), F.size(fields).alias("n"), padded.alias("padded"))
    dup = nonblank.select("*", (F.row_number().over(w) > 1).alias("dup"))
    problems = F.array_compact(F.array(
        F.when(F.col("n") != 3, F.lit("field_count")),
        F.when(F.col("padded"), F.lit("padded")),
        F.when(F.col("dup"), F.lit("duplicate_name")),
    ))
    found = dup.select("roster_id", "line_no", F.explode(problems).alias("problem"))
    blanks = recs.where(blank).select("roster_id", "line_no", F.lit("blank").alias("problem"))
    return found.unionByName(blanks)


def roster_alias_owners(roster: DataFrame) -> DataFrame:
    """Per alias and tier: the owning (earliest) record, how many later records it shadows, and
    whether a first-name alias is also some record's surname."""
    parts = roster_name_parts(roster)
    sur = parts.select("pos", "display", F.lit("surname").alias("tier"), F.col("surname").alias("alias"))
    first = parts.where(F.col("first_name").isNotNull()).select(
        "pos", "display", F.lit("first_name").alias("tier"), F.col("first_name").alias("alias")
    )
    both = sur.unionByName(first)
    owners = both.groupBy("alias", "tier").agg(
        F.min(F.struct("pos", "display")).alias("o"), F.count(F.lit(1)).alias("n")
    )
    surnames = parts.select(F.col("surname").alias("alias")).distinct().select("alias", F.lit(True).alias("is_sur"))
    return owners.join(surnames, "alias", "left").select(
        "alias", "tier",
        F.col("o.pos").alias("owner_pos"), F.col("o.display").alias("owner"),
        (F.col("n") - 1).cast("bigint").alias("shadowed"),
        ((F.col("tier") == "first_name") & F.coalesce("is_sur", F.lit(False))).alias("also_surname"),
    )


def roster_revision_diff(old: DataFrame, new: DataFrame) -> DataFrame:
    """Distinct (player, country, position) triples removed from old and added in new."""
    o = old.select("player", "country", "position").distinct()
    n = new.select("player", "country", "position").distinct()
    removed = o.subtract(n).withColumn("change", F.lit("removed"))
    added = n.subtract(o).withColumn("change", F.lit("added"))
    return removed.unionByName(added)


def unreachable_roster_players(roster: DataFrame) -> DataFrame:
    """Records that can never win a vote: pos and player.

    Each record's surname and first name stand as a text of their own, and go through the
    same matching as tweets. More words could only add competitors, so a record that gets
    neither vote gets none.
    """
    parts = roster_name_parts(roster)
    texts = parts.select("pos", "display", F.explode(F.array("surname", "first_name")).alias("text")).where("text is not null")
    named = texts.select(F.xxhash64("pos", "text").alias("line_id"), F.col("pos").alias("own"), "text")
    aliases = alias_table(roster)
    votes = pick_votes(mention_join(named, aliases, ("own",)), aliases, ("own",))
    reached = votes.where("own = pos").select("pos").distinct()
    return parts.join(reached, "pos", "left_anti").select("pos", F.col("display").alias("player"))

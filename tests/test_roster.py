"""Rosters: line endings, blank records, trimming, name parts, audits and revisions."""

import pytest

from tests.helpers import roster_df

from crowdscore.operators import roster_checks
from crowdscore.sources.roster import RosterNotFound, load_roster, roster_name_parts


@pytest.mark.parametrize("sep", ["\r", "\n", "\r\n"])
def test_any_line_ending_keeps_order(spark, sep):
    recs = ["Ana RIVERA;N;1. Forward", "Ben MUELLER;S;1. Forward", "TAVO;N;1. Forward"]
    got = [(r.pos, r.player) for r in load_roster(roster_df(spark, recs, sep=sep)).orderBy("pos").collect()]
    assert got == [(1, "Ana RIVERA"), (2, "Ben MUELLER"), (3, "TAVO")]


def test_blank_records_padding_and_short_records(spark):
    content = "Ana RIVERA;N;F\r\n\r\n   \r\n  Ben   MUELLER ; S ;F \r\nSOLO\r\nname;country;position\r\n"
    df = spark.createDataFrame([(2, "r", content)], "roster_id bigint, path string, content string")
    got = [(r.pos, r.player, r.country, r.position) for r in load_roster(df, 2).orderBy("pos").collect()]
    assert got == [(1, "Ana RIVERA", "N", "F"), (2, "Ben MUELLER", "S", "F"), (3, "SOLO", None, None), (4, "name", "country", "position")]


def test_missing_roster_is_an_error(spark):
    with pytest.raises(RosterNotFound):
        load_roster(roster_df(spark, ["A B;C;D"]), 7)


def test_name_parts(spark):
    r = load_roster(roster_df(spark, ["Jan-Erik SOLBERG;W;M", "TAVO;N;F", "Carl VAN DOREN;E;M", "Ana MÜLLER;E;D"]))
    got = [(p.display, p.surname, p.first_name) for p in roster_name_parts(r).orderBy("pos").collect()]
    assert got == [("Jan-Erik SOLBERG", "solberg", "jan-erik"), ("TAVO", "tavo", None),
                   ("Carl VAN DOREN", "doren", "carl"), ("Ana MÜLLER", "mueller", "ana")]


def test_validation_problems(spark):
    content = "A B;C;D\n\nA B;C;D\n x y;C;D\nE F;G\nH  I;J;K;L\n"
    df = spark.createDataFrame([(1, "r", content)], "roster_id bigint, path string, content string")
    got = sorted((r.line_no, r.problem) for r in roster_checks.roster_validation(df).collect())
    assert got == [(2, "blank"), (3, "duplicate_name"), (4, "padded"), (5, "field_count"), (6, "field_count"), (6, "padded")]


def test_alias_owners_and_revision_diff(spark):
    r1 = load_roster(roster_df(spark, ["Ana RIVERA;N;F", "Dana RIVERA;E;M", "Rivera KOWAL;S;D"]))
    owners = {(o.alias, o.tier): (o.owner_pos, o.shadowed, o.also_surname) for o in roster_checks.roster_alias_owners(r1).collect()}
    assert owners[("rivera", "surname")] == (1, 1, False)
    assert owners[("rivera", "first_name")] == (3, 0, True)
    r2 = load_roster(roster_df(spark, ["Ana RIVERA;N;F", "Dana RIVERA;E;D"], roster_id=2), 2)
    diff = sorted((d.player, d.position, d.change) for d in roster_checks.roster_revision_diff(r1, r2).collect())
    assert diff == [("Dana RIVERA", "D", "added"), ("Dana RIVERA", "M", "removed"), ("Rivera KOWAL", "D", "removed")]

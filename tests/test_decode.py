"""Strict decoding, rejection reasons, typed nested columns, member profiles and JSON export."""

import json
import os

from tests.helpers import DATE, lines_df, local_path, tweet_line

from crowdscore.operators import decode
from crowdscore.session import new_work_folder
from crowdscore.sources import json_lines

# Lines made up for the test: deliberately broken JSON, notices and odd values.
REJECTS = [
    ('{"text":"a"', "malformed"),
    ("{'text':'a'}", "malformed"),
    ("", "malformed"),
    ("   ", "malformed"),
    ('{"text":"a","created_at":"Thu Jul 03 05:17:20 +0000 2031"} trailing', "malformed"),
    ('{"text":"a","created_at":"Thu Jul 03 05:17:20 +0000 2031"}{"b":1}', "malformed"),
    ('{"text":"a" "created_at":"x"}', "malformed"),
    ('{"text":"a","x":NaN}', "malformed"),
    ('{"text":"a","created_at":"Thu Jul 03 05:17:20 +0000 2031"}]', "malformed"),
    ('{"text":"a","created_at":"Thu Jul 03 05:17:20 +0000 2031"}] x}', "malformed"),
    ('{"text":"a","created_at":"Thu Jul 03 05:17:20 +0000 2031"},1', "malformed"),
    ('{"text":"a\\u0000","created_at":"Thu Jul 03 05:17:20 +0000 2031"}\t', "ok"),
    ('[{"text":"goal"}]', "not_object"),
    ("7", "not_object"),
    ("null", "not_object"),
    ('"goal"', "not_object"),
    ('{"delete":{}}', "no_text"),
    ('{"text":null}', "no_text"),
    ('{"text":5}', "no_text"),
    ('{"text":"goal"}', "bad_date"),
    ('{"text":"goal","created_at":"junk"}', "bad_date"),
    ('{"text":"goal","created_at":5}', "bad_date"),
    ('{"text":"goal","created_at":"Thu Jul 03 05:17:20 +0000 2031"}', "ok"),
    (' {"text":"goal","created_at":"Thu Jul 03 05:17:20 +0000 2031"} ', "ok"),
    ('{"text":1,"text":"later wins","created_at":"Thu Jul 03 05:17:20 +0000 2031"}', "ok"),
    ('{"text":"big","id":150000000000000000000000000000000000000000,"created_at":"Thu Jul 03 05:17:20 +0000 2031"}', "ok"),
]


def test_rejection_reasons(spark):
    df = lines_df(spark, [v for v, _ in REJECTS])
    got = {r.line_id: r.reason for r in decode.classify_lines(df).collect()}
    assert [got[i + 1] for i in range(len(REJECTS))] == [r for _, r in REJECTS]


def test_reject_report_counts_every_line_once(spark):
    df = lines_df(spark, [v for v, _ in REJECTS])
    rows = {r.reason: r.lines for r in decode.json_reject_report(df).collect()}
    assert set(rows) == {"malformed", "not_object", "no_text", "bad_date", "ok"}
    assert sum(rows.values()) == len(REJECTS)
    quarantined = decode.reject_quarantine(df)
    assert quarantined.count() == len(REJECTS) - rows["ok"]


def test_parse_tweets_keeps_last_duplicate_and_escapes(spark):
    df = lines_df(spark, ['{"text":1,"text":"a\\u00fc\\nb\\rc"}'])
    row = decode.parse_tweets(df).collect()[0]
    assert row.text == "aü\nb\rc" and row.created_at is None


def test_json_extract_nested_types(spark):
    obj = {
        "id_str": "9", "user": {"id_str": "4", "screen_name": "u", "followers_count": 12},
        "lang": "en", "entities": {"hashtags": [{"text": "Goal"}, {"text": 5}, {"text": "WC"}]},
        "retweeted_status": {"id_str": "8"}, "coordinates": {"type": "Point", "coordinates": [4.5, 52.1]},
    }
    odd = {"id_str": 9, "user": {"followers_count": 1.5}, "coordinates": {"type": "Line", "coordinates": [1, 2]}}
    df = lines_df(spark, [json.dumps(obj), json.dumps(odd), "[1]"])
    rows = {r.line_id: r for r in decode.json_extract_nested(df).collect()}
    assert set(rows) == {1, 2}
    a = rows[1]
    assert (a.id_str, a.user_id, a.screen_name, a.followers, a.lang, a.hashtags, a.retweet_of, a.lon, a.lat) == (
        "9", "4", "u", 12, "en", ["Goal", "WC"], "8", 4.5, 52.1)
    b = rows[2]
    assert (b.id_str, b.followers, b.hashtags, b.lon) == (None, None, None, None)


def test_member_profile(spark):
    df = lines_df(spark, ['{"a":1,"b":"x","a":"y"}', '{"a":null,"c":[1],"d":{"e":1},"f":true}', "[1]", "bad"])
    got = {(r.member, r.json_type): r.objects for r in decode.json_member_profile(df).collect()}
    assert got == {("a", "string"): 1, ("b", "string"): 1, ("a", "null"): 1, ("c", "array"): 1, ("d", "object"): 1, ("f", "boolean"): 1}


def test_json_export_round_trip(spark):
    values = [json.dumps({"id_str": "1", "entities": {"hashtags": [{"text": "b"}, {"text": "a"}]}}),
              json.dumps({"id_str": "2", "coordinates": {"type": "Point", "coordinates": [1.25, -3.5]}}),
              json.dumps({"lang": "é\"\\/"})]
    src = decode.json_extract_nested(lines_df(spark, values))
    path = new_work_folder(spark, "export-test")
    json_lines.write_json_lines(src, path)
    back = json_lines.read_json_lines(spark, path, json_lines.NESTED_SCHEMA)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, src.collect()))
    folder = local_path(path)
    text = "".join(open(os.path.join(folder, f)).read() for f in os.listdir(folder) if f.endswith(".json"))
    assert '"retweet_of":null' in text


def test_reject_counts_do_not_copy_objects_out_of_the_parse(spark):
    """The copy costs as much as the parse, and only readers of `doc` need it."""
    classified = decode.classify_lines(lines_df(spark, ['{"text":"a"}']))
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    assert "$[0], VariantType" not in plan(classified.groupBy("reason").count())
    assert "$[0], VariantType" in plan(classified.select("doc"))


def test_dated_tweets_are_the_lines_classified_as_ok(spark):
    """The lines are made up or damaged on purpose; each reader must take exactly the same ones."""
    good = tweet_line("goal é 😀 \"x\" \\ \n", extra={"a": [1, {"text": 2}]})
    body = good[1:-1]
    sentinel = '{"text":"\\u0000"}'
    values = [
        good, f"  {good}\t\n", f"{good} x", f"{good},1", f"{good}{good}", f"{good},{good}", f"{good}]", f"{good},{sentinel}", f"[{good}]",
        good[:-1], "", " ", "null", "5", '"text"', "[]", "{}", None, sentinel, "{" + body + ",}", "{" + body + ',"n":NaN}', "{" + body + ",'n':1}",
        "{" + body + ',"n":01}', "{" + body + ',"n":+1}', "{" + body + ',"n":Infinity}', "{" + body + ',"n":"a\tb"}', "{" + body + ",n:1}",
        "{" + body + ',"n":1e999}', "{" + body + f',"n":{"7" * 900}}}', "{" + body + f',"n":{"7" * 1100}}}', "{" + body + f',"n":0.{"7" * 1100}}}',
        "{" + body + ',"n":' + "[" * 990 + "]" * 990 + "}", "{" + body + ',"n":' + "[" * 1010 + "]" * 1010 + "}",
        "{" + body + ',"text":"last"}', "{" + body + ',"text":5}', "{" + body + ',"text":null}', '{"text":null,' + body + "}", '{"text":{"a":1,"a":2},' + body + "}",
        "{" + body + ',"created_at":7}', "{" + body + ',"o":{"a":1,"a":2}}', "{" + body + ',"n":"\\ud800"}', "{" + body + ',"n":"\\x"}', "{" + body + ',"n":1} // note',
        '{"TEXT":"a","created_at":"' + DATE + '"}', '{"\\u0074ext":"escaped name","created_at":"' + DATE + '"}', tweet_line(""), tweet_line("\x00"), tweet_line("t", "soon"),
        tweet_line("t", ""), tweet_line("t", "Thu Feb 30 05:17:20 +0000 2031"), tweet_line(["t"]), tweet_line({"t": 1}), tweet_line(True), "\ufeff" + good,
    ]
    lines = lines_df(spark, values)
    want = decode.classify_lines(lines).where("reason = 'ok'").select("line_id", "text", "created")
    got = decode.dated_tweets(lines)
    assert got.columns == want.columns
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect())) and want.count() > 3

"""Small inputs built inside tests."""

import json

DATE = "Thu Jul 03 05:17:20 +0000 2031"


def tweet_line(text, created_at=DATE, **extra):
    """A tweet line made up for a test."""
    obj = {"text": text, "created_at": created_at}
    obj.update(extra)
    return json.dumps(obj, ensure_ascii=False)


def lines_df(spark, values, start_id=1):
    rows = [(start_id + i, f"collect/2031-07-03/stream-00.jsonl", v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "line_id bigint, source_file string, value string")


def roster_df(spark, records, roster_id=1, sep="\r"):
    return spark.createDataFrame([(roster_id, "rosters/r.csv", sep.join(records))], "roster_id bigint, path string, content string")


# An invented roster: ordinary names, folding, one-token, three-token, shared surname,
# hyphenated first name, family-name-first and an unreachable record.
INVENTED_ROSTER = [
    "Ana RIVERA;Northland;1. Forward",
    "Ben MUELLER;Southland;1. Forward",
    "TAVO;Northland;1. Forward",
    "Carl VAN DOREN;Eastland;2. Midfielder",
    "Dana RIVERA;Eastland;2. Midfielder",
    "Jan-Erik SOLBERG;Westland;2. Midfielder",
    "Jan KOWAL;Southland;3. Defender",
    "KIM Minho;Westland;3. Defender",
    "Ana MUELLER;Eastland;3. Defender",
]


def local_path(uri):
    """A local file system path for a 'file:' URI."""
    return uri[len("file:"):] if uri.startswith("file:") else uri

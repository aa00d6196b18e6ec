"""Alias suggestions and retweet cascades against plain-Python models. Names and ids in small inputs are made up."""

import random
from collections import Counter, defaultdict

import regex

from crowdscore import jobs
from crowdscore.operators.cascades import retweet_cascades, trace_roots
from crowdscore.operators.row_votes import RowVotes
from crowdscore.operators.suggestions import suggest_player_aliases
from crowdscore.sources.roster import load_roster
from pyspark.sql import functions as F
from tests import brute
from tests.helpers import INVENTED_ROSTER, roster_df
from tests.test_reports_against_brute_force import _dedupe, folder, world


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def model_suggestions(texts, records):
    names = [(brute.normalize(p.split(" ")[-1]), brute.normalize(p.split(" ")[0]) if " " in p else None, p) for p in records]
    owner = {}
    for surname, _, player in names:
        owner.setdefault(surname, player)
    first = {f for _, f, _ in names}
    found = Counter()
    for text in texts:
        searched = brute.searched_text(text)
        before = regex.split("[\x85\u2028\u2029]", searched)[0]
        searched = "" if "$" in searched[len(before) :] else before.split("$")[-1]
        if any(brute.alias_occurs(s, searched) for s in owner):
            continue
        for word in set(regex.findall(r"[\p{L}\p{Nd}_][\p{L}\p{Nd}\p{Mn}_]*", searched)) - first:
            found.update((word, s) for s in owner if min(len(word), len(s)) >= 5 and one_edit(word, s))
    return {(w, s, owner[s], n) for (w, s), n in found.items()}


def test_suggestions_equal_the_model(spark, folder, world):
    players = [r.player for r in jobs.load_roster(spark, folder).orderBy("pos").collect()]
    want = model_suggestions([t for _, _, t in world["goal"].values()], players)
    assert {tuple(r) for r in jobs.suggest_player_aliases(spark, folder).collect()} == want and want


def test_suggestions_on_small_inputs(spark):
    texts = ["Riverra goal", "RIVRA! rivra", "Muller und Rivxxa", "Rivera, Solbreg", "solbergs Danna", "sölberg 𝐱olberg"]
    goal = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {tuple(r) for r in suggest_player_aliases(goal, load_roster(roster_df(spark, INVENTED_ROSTER), 1)).collect()}
    assert got == model_suggestions(texts, [r.split(";")[0] for r in INVENTED_ROSTER])


def test_votes_in_the_row_equal_the_joined_ones(spark, folder):
    votes = RowVotes(jobs.load_roster(spark, folder))
    from crowdscore.functions.text import name_search_text

    priority = votes.priority(name_search_text(F.col("text")))
    got = jobs.detect_goal_tweets(spark, folder).select("line_id", votes.player(priority).alias("player")).where("player is not null")
    want = jobs.match_first_name_fallback(spark, folder).select("line_id", "player")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def model_cascades(tweets):
    source = {i: s for i, (_, s) in tweets.items() if s is not None}
    found = defaultdict(list)
    for i in source:
        at, steps = i, 0
        while at in source and steps <= len(source):
            at, steps = source[at], steps + 1
        if at not in source:
            found[at].append(steps)
    return {(r, tweets[r][0] if r in tweets else None, len(s), s.count(1), max(s)) for r, s in found.items()}


def test_cascades_equal_the_model(spark, folder, world):
    tweets = {i: (world["recs"][line]["user_id"], world["recs"][line]["retweet_of"]) for i, (line, _) in _dedupe(world).items()}
    got = {tuple(r) for r in jobs.retweet_cascades(spark, folder).collect()}
    assert got == model_cascades(tweets) and got


def test_long_chains_and_loops(spark):
    rng = random.Random(3)
    tweets = {f"c{i}": ("u", f"c{i - 1}" if i else None) for i in range(100)}
    tweets |= {f"x{i}": (None, rng.choice(["missing", "c7", "c99", *(f"x{j}" for j in range(i))])) for i in range(60)}
    tweets |= {"l1": ("u", "l2"), "l2": ("u", "l3"), "l3": ("u", "l1"), "into": ("u", "l2"), "self": ("u", "self")}
    df = spark.createDataFrame([(i, *t) for i, t in tweets.items()], "id_str string, user_id string, retweet_of string")
    assert {tuple(r) for r in retweet_cascades(df).collect()} == model_cascades(tweets)
    assert trace_roots(spark.createDataFrame([], "id string, source string")).isEmpty()

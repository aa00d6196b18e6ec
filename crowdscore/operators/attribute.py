"""Scorer attribution: each goal tweet votes for at most one roster player; buckets elect.

The alias search is an equi-join: the distinct word tokens of each tweet's searched
text are joined to the roster aliases' first tokens (broadcast when the roster is
of bounded size), and only aliases with punctuation inside get a residual whole-word
regex test. No nested-loop join and no Python runs per row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.patterns import FOLD_PAIRS, MIN_VOTES, SENTINEL
from crowdscore.functions.text import name_search_text, tokens, whole_word_in
from crowdscore.session import bounded_broadcast, stored
from crowdscore.sources.roster import roster_aliases

BUCKET = ("bucket_key", "bucket_start")


def alias_table(roster: DataFrame, pairs=None) -> DataFrame:
    """The roster's aliases, marked for broadcast when small, with the record's country.

    They are written once, so that a job that uses them several times parses the roster once.
    """
    return bounded_broadcast(stored(roster_aliases(roster, pairs, "country"), "aliases"))


def mention_join(
    goal_tweets: DataFrame, aliases: DataFrame, keep: Sequence[str] = BUCKET, pairs=FOLD_PAIRS, compat: bool = True
) -> DataFrame:
    """One row per goal tweet and roster alias (pos, tier) occurring in it as a whole word.

    aliases comes from alias_table. Output: line_id, keep..., pos, tier, alias,
    display, priority, country.
    """
    keep = tuple(keep)
    searched = goal_tweets.select(
        "line_id", *keep, name_search_text(F.col("text"), pairs, compat).alias("searched")
    )
    exploded = searched.select(
        "line_id", *keep, "searched", F.explode(tokens(F.col("searched"))).alias("key")
    )
    hits = exploded.join(aliases, "key").where(
        F.col("single_token") | whole_word_in(F.col("searched"), F.col("alias"))
    )
    return hits.select(
        "line_id", *keep, "pos", "tier", "alias", "display", "priority", "country"
    )


def match_surname(mentions: DataFrame, aliases: DataFrame) -> DataFrame:
    """Per goal tweet with a surname match, the earliest such record: line_id, pos, player."""
    best = (
        mentions.where(F.col("tier") == "surname")
        .groupBy("line_id")
        .agg(F.min("priority").alias("priority"))
    )
    names = aliases.select("priority", "pos", F.col("display").alias("player"))
    return best.join(names, "priority").select("line_id", "pos", "player")


def pick_votes(
    mentions: DataFrame, aliases: DataFrame, keep: Sequence[str] = BUCKET
) -> DataFrame:
    """At most one vote per goal tweet: earliest surname match, else earliest first-name match.

    One integer min(priority) per tweet (a hash aggregate), then the record's name is
    joined back by priority from the broadcast alias table.
    """
    keep = tuple(keep)
    best = mentions.groupBy("line_id", *keep).agg(F.min("priority").alias("priority"))
    return best.join(aliases.select("priority", "pos", "tier", F.col("display").alias("player")), "priority").select(
        "line_id", *keep, "pos", "player", "tier"
    )


def votes_per_bucket(votes: DataFrame, keep: Sequence[str] = ("bucket_key",)) -> DataFrame:
    """Votes per bucket and display name (records sharing a name pool their votes).

    A partial count runs before the shuffle, so a hot bucket collapses map-side.
    """
    return votes.groupBy(*keep, "player").agg(F.count(F.lit(1)).alias("votes"))


def bucket_winner(per_bucket: DataFrame, keep: Sequence[str] = ("bucket_key",)) -> DataFrame:
    """Per bucket: the most-voted name (ties to the smallest name), its votes and the bucket total."""
    best = F.min(F.struct((-F.col("votes")).alias("neg"), F.col("player").alias("player")))
    agg = per_bucket.groupBy(*keep).agg(best.alias("w"), F.sum("votes").alias("total"))
    return agg.select(
        *keep,
        F.col("w.player").alias("player"),
        (-F.col("w.neg")).cast("bigint").alias("votes"),
        F.col("total").cast("bigint").alias("total"),
    )


def vote_threshold(
    winners: DataFrame,
    min_votes: int = MIN_VOTES,
    sentinel: str = SENTINEL,
    keep: Sequence[str] = ("bucket_key",),
) -> DataFrame:
    """The winner's name if its own count reaches min_votes, else the sentinel; rows are kept."""
    return winners.select(
        *keep,
        F.when(F.col("votes") >= min_votes, F.col("player")).otherwise(F.lit(sentinel)).alias("scorer"),
        "votes",
    )


def elect(
    votes: DataFrame,
    min_votes: int = MIN_VOTES,
    sentinel: str = SENTINEL,
    keep: Sequence[str] = ("bucket_key",),
) -> DataFrame:
    """Votes (keep..., player) to one scorer row per bucket: keep..., scorer, votes."""
    return vote_threshold(
        bucket_winner(votes_per_bucket(votes, keep), keep), min_votes, sentinel, keep
    )


def elect_counts(
    counts: DataFrame,
    min_votes: int = MIN_VOTES,
    sentinel: str = SENTINEL,
    keep: Sequence[str] = ("bucket_key",),
) -> DataFrame:
    """The same from counted votes (keep..., player, votes), which may hold several rows per player."""
    totals = counts.groupBy(*keep, "player").agg(F.sum("votes").alias("votes"))
    return vote_threshold(bucket_winner(totals, keep), min_votes, sentinel, keep)


def attribute_votes(
    goal_tweets: DataFrame, roster: DataFrame, keep: Sequence[str] = BUCKET, pairs=FOLD_PAIRS, compat: bool = True
) -> DataFrame:
    """Goal tweets and a roster to one vote row per voting tweet.

    pairs is the letter folding applied to names and text; compat=False searches
    names in the whole normalized text.
    """
    aliases = alias_table(roster, pairs)
    return pick_votes(mention_join(goal_tweets, aliases, keep, pairs, compat), aliases, keep)


def attribute_scorers(
    goal_tweets: DataFrame,
    roster: DataFrame,
    min_votes: int = MIN_VOTES,
    sentinel: str = SENTINEL,
    keep: Sequence[str] = BUCKET,
    pairs=FOLD_PAIRS,
    compat: bool = True,
) -> DataFrame:
    """One scorer per bucket with at least one vote: keep..., scorer, votes."""
    votes = attribute_votes(goal_tweets, roster, keep, pairs, compat)
    return elect(votes, min_votes, sentinel, keep)


def bucket_vote_breakdown(per_bucket: DataFrame) -> DataFrame:
    """Every candidate of every bucket with its votes, place (1 = winner) and share.

    Windows partition by bucket; one bucket holds at most one row per roster name.
    """
    from pyspark.sql import Window

    w_rank = Window.partitionBy("bucket_key").orderBy(F.col("votes").desc(), F.col("player"))
    w_all = Window.partitionBy("bucket_key")
    return per_bucket.select(
        "bucket_key",
        "player",
        F.col("votes").cast("bigint").alias("votes"),
        F.row_number().over(w_rank).cast("int").alias("place"),
        (F.col("votes") / F.sum("votes").over(w_all)).cast("double").alias("share"),
    )


def attribute_scorers_in_match(
    goal_tweets: DataFrame,
    roster: DataFrame,
    windows: DataFrame,
    min_votes: int = MIN_VOTES,
    sentinel: str = SENTINEL,
) -> DataFrame:
    """Bucket scorers where a tweet may only vote for players of a team playing when it was written.

    windows: (match_id, country, win_start, win_end), one row per match and team.
    Mentions are joined to the windows on the record's country (an equi-join with
    a broadcast, fixed-size schedule) and kept when the tweet's instant lies inside.
    """
    keep = ("bucket_key", "bucket_start", "created")
    aliases = alias_table(roster)
    m = mention_join(goal_tweets, aliases, keep)
    allowed = m.join(bounded_broadcast(windows), "country").where(
        (F.col("created") >= F.col("win_start")) & (F.col("created") < F.col("win_end"))
    )
    best = allowed.groupBy("line_id", *BUCKET).agg(F.min("priority").alias("priority"))
    votes = best.join(aliases.select("priority", F.col("display").alias("player")), "priority")
    return elect(votes, min_votes, sentinel, keep=BUCKET)


def count_votes_by(tweets: DataFrame, aliases: DataFrame, group: str) -> DataFrame:
    """Per value of the group column: tweets, goal_tweets and votes, from one decoding of the corpus.

    tweets needs line_id, text, is_goal and the group column. Each tweet gives one row
    without a word, which counts it, and a goal tweet one more per word, which looks for
    names. Only words that hit are told apart by line_id; everything else is counted
    before the shuffle.
    """
    searched = tweets.select(
        group, "line_id", "is_goal", F.when(F.col("is_goal"), name_search_text(F.col("text"))).alias("searched")
    )
    itself = F.array(F.lit(None).cast("string"))
    words = searched.select(
        "*", F.explode(F.when(F.col("is_goal"), F.concat(itself, tokens(F.col("searched")))).otherwise(itself)).alias("word")
    )
    named = (F.col("word") == F.col("key")) & (F.col("single_token") | whole_word_in(F.col("searched"), F.col("alias")))
    counted = F.col("word").isNull()
    return words.join(aliases.select("key", "single_token", "alias"), named, "left").groupBy(group).agg(
        F.count(F.when(counted, 1)).alias("tweets"),
        F.count(F.when(counted & F.col("is_goal"), 1)).alias("goal_tweets"),
        F.count_distinct(F.when(F.col("key").isNotNull(), F.col("line_id"))).alias("votes"),
    )

"""Goal detection: keep tweets with a goal word or a scoreline and key them by time bucket.

Detection is row-local: no shuffle, one JSON parse per line, all predicates in the JVM.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.dates import bucket_key, bucket_start, parse_created_at
from crowdscore.functions.patterns import BUCKET_MINUTES, GOAL_WORDS
from crowdscore.functions.text import (
    flatten_newlines,
    has_goal_word,
    has_scoreline,
    normalize,
)
from crowdscore.operators.decode import parse_tweets


def flatten_tweets(tweets: DataFrame) -> DataFrame:
    """Tweet text with each LF replaced by a space."""
    return tweets.withColumn("text", flatten_newlines(F.col("text")))


def normalize_tweets(tweets: DataFrame) -> DataFrame:
    """line_id and the lower-cased, folded, flattened text the name matcher sees."""
    return tweets.select("line_id", normalize(flatten_newlines(F.col("text"))).alias("norm"))


def filter_goal_keyword(flat: DataFrame, words: Iterable[str] = GOAL_WORDS) -> DataFrame:
    """Rows whose flattened text holds a goal word as a whole word in its searchable region."""
    return flat.where(has_goal_word(F.col("text"), tuple(words)))


def filter_scoreline(flat: DataFrame) -> DataFrame:
    """Rows whose flattened text holds a scoreline and no line terminator."""
    return flat.where(has_scoreline(F.col("text")))


def is_goal_tweet(text, words: Iterable[str] = GOAL_WORDS, compat: bool = True):
    """The detector's predicate on flattened text: a goal word or a scoreline."""
    return has_scoreline(text, compat) | has_goal_word(text, tuple(words), compat)


def filter_goal_tweets(flat: DataFrame, words: Iterable[str] = GOAL_WORDS) -> DataFrame:
    """Rows passing the goal-word test or the scoreline test, each once (one OR-ed filter)."""
    return flat.where(is_goal_tweet(F.col("text"), words))


def with_created(tweets: DataFrame) -> DataFrame:
    """Tweets whose created_at parses, with the instant as `created`."""
    return tweets.withColumn("created", parse_created_at(F.col("created_at"))).where(
        F.col("created").isNotNull()
    )


def with_bucket(dated: DataFrame, minutes: int = BUCKET_MINUTES, ts: str = "created") -> DataFrame:
    """Add bucket_key and bucket_start of the tumbling UTC bucket."""
    return dated.withColumn("bucket_key", bucket_key(F.col(ts), minutes)).withColumn(
        "bucket_start", bucket_start(F.col(ts), minutes)
    )


def detect_from_tweets(
    tweets: DataFrame,
    minutes: int = BUCKET_MINUTES,
    words: Iterable[str] = GOAL_WORDS,
    keep: Iterable[str] = (),
    compat: bool = True,
) -> DataFrame:
    """Goal tweets from decoded tweets (needs line_id, text, created)."""
    # Behind a generator, the flattened text is made once for all tests of it.
    others = [c for c in tweets.columns if c != "text"]
    flat = tweets.select(*others, F.inline(F.array(F.struct(flatten_newlines(F.col("text")).alias("text")))))
    kept = flat.where(is_goal_tweet(F.col("text"), words, compat) & F.col("created").isNotNull())
    return with_bucket(kept, minutes).select(
        "line_id", "bucket_key", "bucket_start", "text", "created", *keep
    )


def detect_goal_tweets(
    lines: DataFrame,
    minutes: int = BUCKET_MINUTES,
    words: Iterable[str] = GOAL_WORDS,
    keep: Iterable[str] = (),
    compat: bool = True,
) -> DataFrame:
    """Raw lines to goal tweets: line_id, bucket_key, bucket_start, text (and created).

    Unparsable lines and bad dates are dropped without failing; repeated lines are
    each kept. No shuffle: every step is row-local. compat=False searches goal words
    and scorelines in the whole text, ignoring '$' and line terminators.
    """
    keep = tuple(keep)
    return detect_from_tweets(parse_tweets(lines, *keep), minutes, words, keep, compat)

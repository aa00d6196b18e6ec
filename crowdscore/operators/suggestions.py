"""Misspelt surnames in goal tweets, as candidates for further roster aliases."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.patterns import FOLD_PAIRS
from crowdscore.functions.text import name_search_text, tokens
from crowdscore.operators.row_votes import RowVotes, is_surname
from crowdscore.session import bounded_broadcast
from crowdscore.sources.roster import roster_name_parts


def shortened(word: Column) -> Column:
    """The word itself and the word without each one of its characters.

    Two words that one inserted, deleted or replaced character turns into each other have
    one of these in common.
    """
    cut = F.transform(F.sequence(F.lit(1), F.length(word)), lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word))))
    return F.array_distinct(F.concat(F.array(word), cut))


def suggest_player_aliases(goal_tweets: DataFrame, roster: DataFrame, min_length: int = 5, pairs=FOLD_PAIRS) -> DataFrame:
    """Words one edit away from a surname, in goal tweets that name no surname: word, surname, player, tweets.

    Both words have at least min_length characters. First names of the roster are left out.
    player is the earliest record with that surname; tweets counts the tweets with the word.
    Words are counted first, so the comparison grows with the vocabulary and not with the tweets.
    """
    searched = goal_tweets.select(name_search_text(F.col("text"), pairs).alias("searched"))
    unnamed = searched.where(~is_surname(RowVotes(roster, pairs).priority(F.col("searched"))))
    parts = roster_name_parts(roster, pairs)
    words = (
        unnamed.select(F.explode(tokens(F.col("searched"))).alias("word"))
        .where(F.length("word") >= min_length)
        .groupBy("word")
        .agg(F.count("*").alias("tweets"))
        .join(bounded_broadcast(parts.select(F.col("first_name").alias("word")).where("word is not null").distinct()), "word", "left_anti")
    )
    surnames = parts.where(F.length("surname") >= min_length).groupBy("surname").agg(F.min_by("display", "pos").alias("player"))
    keyed = bounded_broadcast(surnames.select("surname", "player", F.explode(shortened(F.col("surname"))).alias("key")))
    near = words.select("word", "tweets", F.explode(shortened(F.col("word"))).alias("key")).join(keyed, "key")
    return near.where(F.levenshtein("word", "surname") == 1).select("word", "surname", "player", "tweets").distinct()

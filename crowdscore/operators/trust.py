"""How far accounts can be trusted: whether others report the same scorers as they do."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crowdscore.operators.records import dedupe_tweets_by_id
from crowdscore.operators.row_votes import tweet_votes
from crowdscore.session import stored

ROUNDS = 10
# Accounts that must report in a bucket before their reports can bear each other out.
LEAST_ACCOUNTS = 3


def reports(records: DataFrame, roster: DataFrame, least: int = LEAST_ACCOUNTS) -> DataFrame:
    """Whom each account reported in which bucket, once: user_id, bucket_key, player.

    Every tweet id counts once. Buckets with reports from fewer than `least` accounts are left out.
    """
    voted = tweet_votes(records, roster, "id_str", "received_at", "line_id", "user_id")
    first = dedupe_tweets_by_id(voted, "user_id", "bucket_key", "player")
    found = first.where("player is not null and user_id is not null").select("user_id", "bucket_key", "player").distinct()
    found = stored(found, "reports")
    # One row per account and bucket first, so that counting accounts needs no set per bucket.
    accounts = found.select("bucket_key", "user_id").distinct().groupBy("bucket_key").agg(F.count("*").alias("accounts"))
    return found.join(accounts.where(F.col("accounts") >= least), "bucket_key", "left_semi")


def reporter_trust(found: DataFrame, rounds: int = ROUNDS) -> DataFrame:
    """Each account's number of reports and its trust, from 0 (nobody agrees) to 1 (everybody does).

    found comes from reports(). All start with trust 1. In every round a player's support in a
    bucket is the trust of those who report the player, as a share of the trust of all reports
    in the bucket; an account's new trust is the mean support of its reports.
    """
    found = stored(found, "shared-reports")
    trust = found.groupBy("user_id").agg(F.count("*").alias("reports"), F.lit(1.0).alias("trust"))
    bucket = Window.partitionBy("bucket_key")
    for _ in range(rounds):
        # One row per bucket and player before the window, which so holds at most a roster's names.
        backed = found.join(trust.select("user_id", "trust"), "user_id").groupBy("bucket_key", "player").agg(F.sum("trust").alias("backing"))
        support = backed.select("bucket_key", "player", (F.col("backing") / F.sum("backing").over(bucket)).alias("support"))
        means = found.join(support, ["bucket_key", "player"]).groupBy("user_id").agg(F.count("*").alias("reports"), F.avg("support").alias("trust"))
        trust = stored(means, "trust")
    # Shares of one can add up to a little more than one.
    return trust.select("user_id", "reports", F.least("trust", F.lit(1.0)).alias("trust"))

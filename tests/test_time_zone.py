"""Results do not depend on the session time zone: buckets, days and hours are UTC."""

import os

from pyspark.sql import functions as F

from crowdscore import jobs

NAMES = ["top_scorers", "five_minute_bucket", "late_tweet_report", "hourly_tweet_volume", "top_hashtags_per_day"]


def _snapshot(spark, folder, name):
    df = getattr(jobs, name)(spark, folder)
    cols = [F.unix_seconds(F.col(c)).alias(c) if t == "timestamp" else F.col(c).cast("string").alias(c) for c, t in df.dtypes]
    return sorted(map(tuple, df.select(*cols).collect()))


def test_session_time_zone_does_not_change_results(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    base = {n: _snapshot(spark, folder, n) for n in NAMES}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        other = {n: _snapshot(spark, folder, n) for n in NAMES}
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert other == base

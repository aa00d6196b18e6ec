"""Jobs over a folder of tables, one function per job, each taking (spark, tables_folder).

The folder holds one Parquet table per name (tweet_lines, roster_files, ...). Each
function reads the tables it needs and returns a DataFrame; nothing is collected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.operators import attribute as att
from crowdscore.operators import decode, detect, tally
from crowdscore.plans import leaderboard
from crowdscore.sources import lines as src_lines
from crowdscore.sources import roster as src_roster
from crowdscore.sources import stage_files


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of the folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "tweet_lines")


def _roster(spark: SparkSession, folder: str, roster_id: int = 1) -> DataFrame:
    return src_roster.load_roster(table(spark, folder, "roster_files"), roster_id)


def _goal_tweets(spark: SparkSession, folder: str, keep=()) -> DataFrame:
    return detect.detect_goal_tweets(_lines(spark, folder), keep=keep)


# ---- sources -------------------------------------------------------------------------

def scan_tweet_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All collected lines of the default globs, untouched."""
    return src_lines.scan_tweet_lines(_lines(spark, folder))


def parse_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Usable tweet objects: line_id, text, created_at."""
    return decode.parse_tweets(_lines(spark, folder)).select("line_id", "text", "created_at")


def load_roster(spark: SparkSession, folder: str) -> DataFrame:
    """Roster 1 as ordered player records."""
    return _roster(spark, folder, 1)


def scan_stage_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Saved goal-tweet stage lines with a key and a non-empty value."""
    return stage_files.scan_stage_tsv(table(spark, folder, "goal_tweet_lines"))


# ---- projections and filters ------------------------------------------------------------

def flatten_newlines(spark: SparkSession, folder: str) -> DataFrame:
    """Tweet text with LF replaced by a space."""
    return detect.flatten_tweets(parse_tweets(spark, folder)).select("line_id", "text")


def normalize_text(spark: SparkSession, folder: str) -> DataFrame:
    """Lower-cased, folded tweet text."""
    return detect.normalize_tweets(parse_tweets(spark, folder))


def parse_created_at(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets whose date parses, with the UTC instant."""
    return decode.parse_tweets(_lines(spark, folder)).where(F.col("created").isNotNull()).select(
        "line_id", "created"
    )


def five_minute_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Each dated tweet's five-minute bucket key and start."""
    dated = decode.parse_tweets(_lines(spark, folder)).where(F.col("created").isNotNull())
    return detect.with_bucket(dated).select("line_id", "bucket_key", "bucket_start")


def roster_name_parts(spark: SparkSession, folder: str) -> DataFrame:
    """Display name, surname and first-name aliases of roster 1."""
    return src_roster.roster_name_parts(_roster(spark, folder))


def filter_goal_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets with a goal word."""
    return detect.filter_goal_keyword(flatten_newlines(spark, folder))


def filter_scoreline(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets with a scoreline."""
    return detect.filter_scoreline(flatten_newlines(spark, folder))


def filter_goal_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets with a goal word or a scoreline."""
    return detect.filter_goal_tweets(flatten_newlines(spark, folder))


def detect_goal_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Goal tweets keyed by five-minute UTC bucket."""
    return _goal_tweets(spark, folder).select("line_id", "bucket_key", "bucket_start", "text")


# ---- attribution ------------------------------------------------------------------------

def _mentions(spark: SparkSession, folder: str):
    aliases = att.alias_table(_roster(spark, folder))
    return att.mention_join(_goal_tweets(spark, folder), aliases), aliases


def mention_join(spark: SparkSession, folder: str) -> DataFrame:
    """Goal tweet and roster alias pairs."""
    m, _ = _mentions(spark, folder)
    return m.select("line_id", "pos", "tier", "alias")


def match_surname(spark: SparkSession, folder: str) -> DataFrame:
    """Earliest surname match per goal tweet."""
    m, aliases = _mentions(spark, folder)
    return att.match_surname(m, aliases)


def _votes(spark: SparkSession, folder: str) -> DataFrame:
    m, aliases = _mentions(spark, folder)
    return att.pick_votes(m, aliases)


def match_first_name_fallback(spark: SparkSession, folder: str) -> DataFrame:
    """At most one vote per goal tweet."""
    return _votes(spark, folder).select("line_id", "bucket_key", "pos", "player", "tier")


def votes_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Votes per bucket and player."""
    return att.votes_per_bucket(_votes(spark, folder))


def bucket_winner(spark: SparkSession, folder: str) -> DataFrame:
    """Most-voted player per bucket with the bucket total."""
    return att.bucket_winner(votes_per_bucket(spark, folder))


def vote_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket winners, weak ones relabelled as the sentinel."""
    return att.vote_threshold(bucket_winner(spark, folder))


def attribute_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """One scorer per bucket."""
    return att.elect(_votes(spark, folder), keep=att.BUCKET)


def goals_per_player(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets won per scorer."""
    return tally.goals_per_player(attribute_scorers(spark, folder))


def leaderboard_sort(spark: SparkSession, folder: str) -> DataFrame:
    """The ranked leaderboard."""
    return tally.leaderboard_sort(goals_per_player(spark, folder))


def top_scorers(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship: raw lines and roster 1 to the ranked leaderboard."""
    return leaderboard.top_scorers(_lines(spark, folder), _roster(spark, folder))


def tally_scorer_files(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per scorer over all saved scorer lines."""
    return tally.tally_scorer_lines(table(spark, folder, "scorer_lines"))


def bucket_vote_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Every candidate per bucket with place and share."""
    return att.bucket_vote_breakdown(votes_per_bucket(spark, folder))


# ---- decoding and JSON --------------------------------------------------------------

def json_extract_nested(spark: SparkSession, folder: str) -> DataFrame:
    """Typed nested columns of every JSON object line."""
    return decode.json_extract_nested(_lines(spark, folder))


def json_reject_report(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per rejection reason."""
    return decode.json_reject_report(_lines(spark, folder))


def json_member_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level members and their JSON types."""
    return decode.json_member_profile(_lines(spark, folder))


def reject_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Unusable lines set aside in a quarantine table (written, then read back)."""
    from crowdscore.session import new_work_folder

    from crowdscore.plans.storage import quarantine_and_detect

    path = new_work_folder(spark, "quarantine")
    quarantine_and_detect(_lines(spark, folder), path)
    return spark.read.parquet(path)


def json_export(spark: SparkSession, folder: str) -> DataFrame:
    """Typed tweet records exported as JSON lines and read back."""
    from crowdscore.session import new_work_folder
    from crowdscore.sources import json_lines

    path = new_work_folder(spark, "json-export")
    json_lines.write_json_lines(json_extract_nested(spark, folder), path)
    return json_lines.read_json_lines(spark, path, json_lines.NESTED_SCHEMA)


# ---- records -------------------------------------------------------------------------

def _records(spark: SparkSession, folder: str) -> DataFrame:
    from crowdscore.operators.records import tweet_records

    return tweet_records(_lines(spark, folder))


def _deduped(spark: SparkSession, folder: str, *keep: str) -> DataFrame:
    from crowdscore.operators.records import dedupe_tweets_by_id as dedupe

    return dedupe(_records(spark, folder), *keep)


def dedupe_tweets_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """One line per tweet id."""
    return _deduped(spark, folder)


def apply_delete_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicated tweets without the deleted ones."""
    from crowdscore.operators import records

    return records.apply_delete_notices(_lines(spark, folder))


def late_tweet_report(spark: SparkSession, folder: str) -> DataFrame:
    """Late arrivals per UTC day."""
    from crowdscore.operators import records

    return records.late_tweet_report(_records(spark, folder))


def lateness_limit_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Votes and bucket scorers that the live leaderboard would lose under each lateness limit."""
    from crowdscore.operators import lateness

    return lateness.lateness_limit_cost(decode.parse_tweets(_lines(spark, folder), "received_at"), _roster(spark, folder))


def reporter_trust(spark: SparkSession, folder: str) -> DataFrame:
    """How well other accounts bear out each account's goal reports."""
    from crowdscore.operators import trust

    return trust.reporter_trust(trust.reports(_records(spark, folder), _roster(spark, folder)))


def top_posters(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 accounts with most tweets."""
    from crowdscore.operators import records

    recs = _records(spark, folder).withColumn("is_goal", _goal_flag())
    deduped = records.dedupe_tweets_by_id(recs, "user_id", "is_goal")
    return records.top_posters(deduped)


# ---- saved runs ------------------------------------------------------------------------

def merge_scorer_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Saved scorer lines of all runs upserted into a bucket-keyed table; newest line wins.

    Runs that are there already are merged together, in one pass over their lines. A run
    that comes later is merged into the same table by itself, with merge_run_batch.
    """
    from crowdscore.operators import runs
    from crowdscore.plans.upsert import VersionedTable
    from crowdscore.session import new_work_folder

    lines = table(spark, folder, "scorer_lines")
    run = F.regexp_extract("source_file", r"\A(.*)/goal_scorer_definer_output", 1)
    names = {r.run for r in lines.select(run.alias("run")).distinct().collect()}
    store = VersionedTable(spark, new_work_folder(spark, "scorer-runs"))
    store.commit(runs.merge_runs(store.data(), lines), store.batches() | names)
    return store.data()


def scorer_run_disagreement(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets where saved runs name different scorers."""
    from crowdscore.operators import runs

    return runs.scorer_run_disagreement(table(spark, folder, "scorer_lines"))


def audit_saved_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Every run's saved scorers next to a recount of its saved goal tweets."""
    from crowdscore.operators import runs

    return runs.audit_saved_runs(table(spark, folder, "goal_tweet_lines"), table(spark, folder, "scorer_lines"), _roster(spark, folder))


def reattribute_saved_goal_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Attribution rerun on saved goal-tweet lines with roster 2."""
    saved = stage_files.scan_stage_tsv(table(spark, folder, "goal_tweet_lines")).withColumnRenamed("value", "text")
    return att.attribute_scorers(saved, _roster(spark, folder, 2), keep=("bucket_key",))


def incremental_leaderboard_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Vote counts merged day by day of arrival into a stored table; the leaderboard from the store."""
    from crowdscore.functions.dates import utc_date
    from crowdscore.plans.upsert import VersionedTable, merge_vote_batch, published_leaderboard
    from crowdscore.session import new_work_folder

    lines = _lines(spark, folder)
    day = utc_date(F.col("received_at"))
    aliases = att.alias_table(_roster(spark, folder))
    keep = ("bucket_key", "received_at")
    goal = detect.detect_goal_tweets(lines, keep=("received_at",))
    votes = att.pick_votes(att.mention_join(goal, aliases, keep), aliases, keep)
    # The corpus is decoded once, into votes stored by day of arrival.
    path = new_work_folder(spark, "votes-by-day")
    votes.select("bucket_key", "player", day.alias("day")).write.partitionBy("day").parquet(path)
    arrived = spark.read.schema("bucket_key string, player string, day date").parquet(path)
    days = [r.d for r in lines.select(day.alias("d")).distinct().orderBy("d").collect()]
    store = VersionedTable(spark, new_work_folder(spark, "vote-counts"))
    for d in days:
        merge_vote_batch(store, d.isoformat(), arrived.where(F.col("day") == F.lit(d)))
    return published_leaderboard(store)


def purge_deleted_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket scorers stored day by day of arrival, without the votes of tweets deleted since."""
    from crowdscore.functions.dates import utc_date
    from crowdscore.plans.purge import PurgedVotes, decode_batch
    from crowdscore.session import new_work_folder

    lines = _lines(spark, folder).withColumn("day", utc_date(F.col("received_at")).cast("string"))
    # The corpus is decoded once and stored by day of arrival.
    path = new_work_folder(spark, "arrivals")
    arrivals = decode_batch(lines, _roster(spark, folder), "day")
    arrivals.write.partitionBy("day").parquet(path)
    stored = spark.read.schema(arrivals.schema).parquet(path)
    store = PurgedVotes(spark, new_work_folder(spark, "purged-votes"))
    for r in lines.select("day").distinct().orderBy("day").collect():
        store.merge(r.day, stored.where(F.col("day") == r.day))
    return store.scorers()


def top_scorers_staged(spark: SparkSession, folder: str) -> DataFrame:
    """The leaderboard as three resumable file-connected stages."""
    from crowdscore.plans.staged import top_scorers_staged as staged
    from crowdscore.session import new_work_folder

    return staged(spark, _lines(spark, folder), _roster(spark, folder), new_work_folder(spark, "staged-run"))


def write_goal_tweets_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Goal tweets stored partitioned by UTC day (dynamic overwrite of the days covered), read back."""
    from crowdscore.plans.storage import write_goal_tweets_by_day as write_days
    from crowdscore.session import new_work_folder

    path = new_work_folder(spark, "goal-tweets-by-day")
    write_days(_goal_tweets(spark, folder), path)
    return spark.read.parquet(path).select("line_id", "day", "bucket_key", "bucket_start", "text")


def build_tweet_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Every tweet of the corpus once, clean and typed, as stored by UTC day; see plans.archive."""
    from crowdscore.plans.archive import build_tweet_archive as build
    from crowdscore.session import new_work_folder

    return build(_lines(spark, folder), new_work_folder(spark, "tweet-archive")).tweets()


def write_stage_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Goals per saved scorer written as 'scorer TAB goals' lines, and those lines read back."""
    from crowdscore.session import new_work_folder

    path = new_work_folder(spark, "stage-tsv")
    stage_files.write_stage_tsv(tally_scorer_files(spark, folder), "scorer", "goals", path)
    return spark.read.option("lineSep", "\n").text(path).withColumnRenamed("value", "line")


# ---- official record -------------------------------------------------------------------

def _scorers(spark: SparkSession, folder: str) -> DataFrame:
    return attribute_scorers(spark, folder)


def attribute_scorers_in_match(spark: SparkSession, folder: str) -> DataFrame:
    """Bucket scorers counting only players of teams on the pitch."""
    from crowdscore.operators.official import match_windows

    goal = _goal_tweets(spark, folder)
    return att.attribute_scorers_in_match(goal, _roster(spark, folder), match_windows(table(spark, folder, "match_schedule")))


def leaderboard_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Detected goals summed per country."""
    from crowdscore.operators import official

    return official.leaderboard_by_country(top_scorers(spark, folder), _roster(spark, folder))


def goals_per_match(spark: SparkSession, folder: str) -> DataFrame:
    """Detected against official goals per match."""
    from crowdscore.operators import official

    return official.goals_per_match(
        _scorers(spark, folder), _roster(spark, folder),
        table(spark, folder, "match_schedule"), table(spark, folder, "official_goals"),
    )


def official_goal_recall(spark: SparkSession, folder: str) -> DataFrame:
    """Whether and how fast each official goal was found."""
    from crowdscore.operators import official

    return official.official_goal_recall(
        _scorers(spark, folder), table(spark, folder, "official_goals"), table(spark, folder, "match_schedule")
    )


def bucket_confirmation(spark: SparkSession, folder: str) -> DataFrame:
    """Whether an official goal explains each player bucket."""
    from crowdscore.operators import official

    return official.bucket_confirmation(
        _scorers(spark, folder), table(spark, folder, "official_goals"), table(spark, folder, "match_schedule")
    )


def official_scorer_comparison(spark: SparkSession, folder: str) -> DataFrame:
    """Detected against official goals per player."""
    from crowdscore.operators import official

    return official.official_scorer_comparison(top_scorers(spark, folder), table(spark, folder, "official_goals"))


def _official(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return table(spark, folder, "match_schedule"), table(spark, folder, "official_goals")


def tune_attribution_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Precision and recall of the attribution for several bucket widths and minimum votes."""
    from crowdscore.operators import settings

    return settings.tune_attribution_settings(_lines(spark, folder), _roster(spark, folder), *_official(spark, folder))


def discover_goal_words(spark: SparkSession, folder: str) -> DataFrame:
    """Words that surge right after official goals."""
    from crowdscore.operators import goal_words

    return goal_words.discover_goal_words(_records(spark, folder), _roster(spark, folder), *_official(spark, folder))


def explain_missed_goals(spark: SparkSession, folder: str) -> DataFrame:
    """For each official goal, how far the tweets got towards finding it."""
    from crowdscore.operators import match_reports

    tweets = decode.parse_tweets(_lines(spark, folder))
    return match_reports.explain_missed_goals(tweets, _roster(spark, folder), *_official(spark, folder))


def crowd_match_results(spark: SparkSession, folder: str) -> DataFrame:
    """Every match's final score by the tweets and by the official record."""
    from crowdscore.operators import match_reports

    return match_reports.crowd_match_results(_records(spark, folder), *_official(spark, folder))


# ---- timeline ---------------------------------------------------------------------------

def _goal_flag():
    """Whether a decoded tweet is a goal tweet (goal word or scoreline, and a readable date)."""
    from crowdscore.functions.text import flatten_newlines

    return detect.is_goal_tweet(flatten_newlines(F.col("text"))) & F.col("created").isNotNull()


def _dated_records(spark: SparkSession, folder: str) -> DataFrame:
    return _records(spark, folder).where(F.col("created").isNotNull())


def _votes_with_time(spark: SparkSession, folder: str) -> DataFrame:
    aliases = att.alias_table(_roster(spark, folder))
    goal = _goal_tweets(spark, folder)
    keep = ("bucket_key", "bucket_start", "created")
    return att.pick_votes(att.mention_join(goal, aliases, keep), aliases, keep)


def goal_events_merged(spark: SparkSession, folder: str) -> DataFrame:
    """Consecutive buckets of one scorer merged into events."""
    from crowdscore.operators import timeline

    return timeline.goal_events_merged(_scorers(spark, folder))


def top_scorer_race(spark: SparkSession, folder: str) -> DataFrame:
    """The standings after every day."""
    from crowdscore.operators import timeline

    return timeline.top_scorer_race(_scorers(spark, folder))


def sliding_window_votes(spark: SparkSession, folder: str) -> DataFrame:
    """Scorers over ten-minute windows sliding by five."""
    from crowdscore.operators import timeline

    return timeline.sliding_window_votes(_votes_with_time(spark, folder))


def goal_spike_buckets(spark: SparkSession, folder: str) -> DataFrame:
    """Buckets whose goal chatter jumps above the prior hour."""
    from crowdscore.operators import timeline

    return timeline.goal_spike_buckets(_goal_tweets(spark, folder))


def hourly_tweet_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets, goal tweets and votes per hour, from one decoding of the corpus."""
    from crowdscore.functions.dates import utc_hour
    from crowdscore.operators import timeline

    dated = decode.parse_tweets(_lines(spark, folder)).where(F.col("created").isNotNull()).withColumn("is_goal", _goal_flag())
    aliases = att.alias_table(_roster(spark, folder))
    return timeline.fill_hours(att.count_votes_by(dated.withColumn("hour", utc_hour(F.col("created"))), aliases, "hour"))


def tweet_volume_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets, goal tweets and distinct users per bucket."""
    from crowdscore.operators import timeline

    dated = _dated_records(spark, folder).withColumn("is_goal", _goal_flag())
    return timeline.tweet_volume_per_bucket(dated)


def retweet_share_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Share of retweets in each bucket's goal chatter."""
    from crowdscore.operators import timeline

    recs = _records(spark, folder)
    goal = detect.detect_from_tweets(recs, keep=("retweet_of",))
    return timeline.retweet_share_per_bucket(goal)


def keyword_hits_per_keyword(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets caught per goal word and rule."""
    from crowdscore.operators import timeline

    return timeline.keyword_hits_per_keyword(decode.parse_tweets(_lines(spark, folder)))


def tweets_per_language(spark: SparkSession, folder: str) -> DataFrame:
    """Tweets, goal tweets and votes per declared language, from one decoding of the corpus."""
    recs = _records(spark, folder).withColumn("is_goal", _goal_flag())
    return att.count_votes_by(recs, att.alias_table(_roster(spark, folder)), "lang")


def vote_tier_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    """Surname and first-name votes and buckets won per player."""
    from crowdscore.operators import timeline

    return timeline.vote_tier_breakdown(_votes(spark, folder), _scorers(spark, folder))


def player_mentions_per_match(spark: SparkSession, folder: str) -> DataFrame:
    """Three most mentioned players per match."""
    from crowdscore.operators import timeline
    from crowdscore.operators.official import match_hours

    dated = decode.parse_tweets(_lines(spark, folder)).where(F.col("created").isNotNull())
    flat = detect.flatten_tweets(dated)
    aliases = att.alias_table(_roster(spark, folder))
    votes = att.pick_votes(att.mention_join(flat, aliases, ("created",)), aliases, ("created",))
    return timeline.player_mentions_per_match(votes, match_hours(table(spark, folder, "match_schedule")))


# ---- labels ------------------------------------------------------------------------------

def _usable_labels(spark: SparkSession, folder: str) -> DataFrame:
    from crowdscore.operators import labels

    return labels.usable_labels(table(spark, folder, "tweet_labels"))


def detector_label_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Detector precision and recall against hand labels."""
    from crowdscore.operators import labels

    verdicts = labels.line_verdicts(_usable_labels(spark, folder))
    # Few lines are labelled, and only those are worth decoding.
    labelled = _lines(spark, folder).join(verdicts, "line_id", "left_semi")
    predicted = detect.filter_goal_tweets(detect.flatten_tweets(decode.parse_tweets(labelled)))
    return labels.detector_label_agreement(verdicts, predicted)


def label_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines on which annotators disagree."""
    from crowdscore.operators import labels

    return labels.label_conflicts(_usable_labels(spark, folder))


def goal_tweet_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Goal probability for every tweet from a model trained on hand labels."""
    from crowdscore.operators import classifier, labels
    from crowdscore.session import new_work_folder

    tweets = decode.parse_tweets(_lines(spark, folder)).select("line_id", "text")
    verdicts = labels.line_verdicts(_usable_labels(spark, folder))
    model_path = new_work_folder(spark, "goal-model")
    result = classifier.train_and_score(tweets, verdicts, model_path=model_path)
    classifier.write_report(spark, result, f"{model_path}-report")
    return result.scores


# ---- roster audits -------------------------------------------------------------------------

def roster_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Problems of every roster's records."""
    from crowdscore.operators import roster_checks

    return roster_checks.roster_validation(table(spark, folder, "roster_files"))


def roster_alias_owners(spark: SparkSession, folder: str) -> DataFrame:
    """Alias owners and shadowed records of roster 1."""
    from crowdscore.operators import roster_checks

    return roster_checks.roster_alias_owners(_roster(spark, folder))


def roster_revision_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Records added and removed between rosters 1 and 2."""
    from crowdscore.operators import roster_checks

    return roster_checks.roster_revision_diff(_roster(spark, folder, 1), _roster(spark, folder, 2))


def unreachable_roster_players(spark: SparkSession, folder: str) -> DataFrame:
    """Records of roster 1 that can never receive a vote."""
    from crowdscore.operators import roster_checks

    return roster_checks.unreachable_roster_players(_roster(spark, folder))


def suggest_player_aliases(spark: SparkSession, folder: str) -> DataFrame:
    """Misspelt surnames that cost players votes, with the player they probably mean."""
    from crowdscore.operators import suggestions

    return suggestions.suggest_player_aliases(_goal_tweets(spark, folder), _roster(spark, folder))


# ---- estimates ------------------------------------------------------------------------------

def approx_vote_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Percentiles of votes per bucket."""
    from crowdscore.operators import estimates

    return estimates.approx_vote_percentiles(bucket_winner(spark, folder))


def approx_distinct_tweets(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct tweet ids."""
    from crowdscore.operators import estimates

    return estimates.approx_distinct_tweets(_records(spark, folder))


def approx_distinct_users_per_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct users per bucket."""
    from crowdscore.functions.dates import bucket_key
    from crowdscore.operators import estimates

    dated = _dated_records(spark, folder).withColumn("bucket_key", bucket_key(F.col("created")))
    return estimates.approx_distinct_users_per_bucket(dated)


def top_hashtags_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Ten most used hashtags per day."""
    from crowdscore.operators import estimates

    return estimates.top_hashtags_per_day(_deduped(spark, folder, "created", "hashtags"))


def approx_top_hashtags(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty most used hashtags over the whole stream."""
    from crowdscore.operators import estimates

    deduped = _deduped(spark, folder, "created", "hashtags").where(F.col("created").isNotNull())
    return estimates.top_hashtags(deduped)


def leaderboard_confidence(spark: SparkSession, folder: str) -> DataFrame:
    """How often each player would lead if the tweets had fallen slightly differently."""
    from crowdscore.operators import confidence

    return confidence.leaderboard_confidence(votes_per_bucket(spark, folder))


def sampled_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Leaderboard estimated from a 50% sample of lines, vote threshold scaled to the sample."""
    from crowdscore.plans.leaderboard import sampled_top_scorers

    return sampled_top_scorers(_lines(spark, folder), _roster(spark, folder), fraction=0.5, seed=7)


# ---- co-mention graph -------------------------------------------------------------------------

def _comention_sets(spark: SparkSession, folder: str) -> DataFrame:
    from crowdscore.operators import graph

    tweets = _deduped(spark, folder, "text")
    return graph.mention_sets(tweets, _roster(spark, folder))


def player_comention_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of players in the co-mention graph."""
    from crowdscore.operators import graph

    return graph.comention_pagerank(_comention_sets(spark, folder), _roster(spark, folder))


def comention_components(spark: SparkSession, folder: str) -> DataFrame:
    """Clusters of players linked by frequent joint mentions."""
    from crowdscore.operators import graph

    return graph.comention_components(_comention_sets(spark, folder))


def retweet_cascades(spark: SparkSession, folder: str) -> DataFrame:
    """Whose reports were retweeted, how often and over how many steps."""
    from crowdscore.operators import cascades

    return cascades.retweet_cascades(_deduped(spark, folder, "user_id", "retweet_of"))


def user_session_bursts(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions of each account's dated tweets, each tweet id once, split by ten quiet minutes."""
    from crowdscore.operators.sessions import user_sessions

    return user_sessions(_deduped(spark, folder, "user_id", "created"))

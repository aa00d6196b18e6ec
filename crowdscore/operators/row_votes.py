"""A tweet's vote picked inside its own row, for streams and for jobs that keep other columns.

The roster becomes constant maps of the plan. A tweet needs no join and no grouping to
find its player, so a stream keeps no state per tweet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crowdscore.functions.text import flatten_newlines, name_search_text, tokens, whole_word_pattern
from crowdscore.operators.detect import is_goal_tweet, with_bucket
from crowdscore.sources.roster import TIER_STEP, roster_aliases

# Largest number of aliases that a plan carries as constants.
MAX_ALIASES = 20_000


class RowVotes:
    """The matching rules of one roster as column expressions over searched text."""

    def __init__(self, roster: DataFrame, pairs=None):
        """Reads the roster once; more than MAX_ALIASES aliases are an error."""
        rows = roster_aliases(roster, pairs).select("priority", "display", "alias", "single_token").limit(MAX_ALIASES + 1).collect()
        if len(rows) > MAX_ALIASES:
            raise ValueError(f"the roster has more than {MAX_ALIASES} aliases")
        rows.sort(key=lambda r: -r.priority)
        self.players = {r.priority: r.display for r in rows}
        # An earlier record owns a shared alias.
        self.words = {r.alias: r.priority for r in rows if r.single_token}
        self.phrases = {r.alias: r.priority for r in rows if not r.single_token}

        # Literals are made once, as a roster has thousands of them.
        self._words = [F.lit(w) for w in self.words]
        # A map is searched from its start, so there is a short one for each length of word.
        by_length: dict[int, dict[str, int]] = {}
        for word, priority in self.words.items():
            by_length.setdefault(len(word), {})[word] = priority
        owners = [(F.lit(n), F.map_from_arrays(F.lit(list(m)), F.lit(list(m.values())).cast("array<long>"))) for n, m in by_length.items()]
        self._owners = F.create_map(*(c for pair in owners for c in pair))
        self._names = F.map_from_arrays(F.lit(list(self.players)).cast("array<long>"), F.lit(list(self.players.values())))

    def _priority(self, searched: Column) -> Column:
        # The plain search rules most texts out at a fraction of the pattern's cost.
        occurs = lambda alias: searched.contains(alias) & searched.rlike(whole_word_pattern([alias]))
        found = [F.when(occurs(alias), F.lit(p).cast("long")) for alias, p in self.phrases.items()]
        if self.words:
            named = F.filter(tokens(searched), lambda t: t.isin(self._words))
            found.append(F.array_min(F.transform(named, lambda t: F.element_at(F.element_at(self._owners, F.length(t)), t))))
        return F.array_min(F.array(*found)) if found else F.lit(None).cast("long")

    def priority(self, searched: Column) -> Column:
        """The priority of the alias that wins the tweet's vote; null if no alias occurs."""
        # As the element of an array, the searched text is made once for all tests of it.
        return F.transform(F.array(searched), self._priority)[0]

    def player(self, priority: Column) -> Column:
        """The display name that belongs to a priority."""
        if not self.players:
            return F.lit(None).cast("string")
        return F.when(priority.isNotNull(), F.element_at(self._names, priority))


def is_surname(priority: Column) -> Column:
    """Whether a vote was won by a surname, and not by a first name or by nobody."""
    return F.coalesce(priority < TIER_STEP, F.lit(False))


def tweet_votes(tweets: DataFrame, roster: DataFrame, *keep: str) -> DataFrame:
    """Every decoded tweet with what it reports: keep..., bucket_key, bucket_start, text, is_goal and player.

    tweets needs text and created. text is flattened; is_goal says whether it is a goal tweet
    with a readable date, and player whom it votes for, null if nobody. No tweet is left out.
    """
    rules = RowVotes(roster)
    flat = flatten_newlines(F.col("text"))
    # Behind generators, so that each test is made once however often its result is used.
    seen = tweets.select(*keep, "created", F.inline(F.array(F.struct(flat.alias("text"), is_goal_tweet(flat).alias("goal")))))
    is_goal = F.col("goal") & F.col("created").isNotNull()
    vote = F.struct(is_goal.alias("is_goal"), F.when(is_goal, rules.priority(name_search_text(F.col("text")))).alias("priority"))
    voted = with_bucket(seen.select(*keep, "created", "text", F.inline(F.array(vote))))
    columns = dict.fromkeys((*keep, "bucket_key", "bucket_start", "text", "is_goal"))
    return voted.select(*columns, rules.player(F.col("priority")).alias("player"))

"""Text expressions: newline flattening, folding, the searchable region and word tests.

Every function takes and returns a Spark Column, so the work stays in the JVM
inside whole-stage code generation; nothing here runs Python per row.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from crowdscore.functions.patterns import (
    FOLD_PAIRS,
    GOAL_WORDS,
    SCORELINE,
    TERMINATORS,
    TOKEN,
    WORD_CHARS,
)


def flatten_newlines(text: Column) -> Column:
    """Replace each LF with one space; CR, TAB and everything else stay."""
    return F.replace(text, F.lit("\n"), F.lit(" "))


def fold_letters(text: Column, pairs: Iterable[tuple[str, str]] = FOLD_PAIRS) -> Column:
    """Apply the letter folding: multi-letter targets by replace, the rest by one translate."""
    singles_from, singles_to = [], []
    out = text
    for src, dst in pairs:
        if len(dst) == 1:
            singles_from.append(src)
            singles_to.append(dst)
        else:
            out = F.replace(out, F.lit(src), F.lit(dst))
    if singles_from:
        out = F.translate(out, "".join(singles_from), "".join(singles_to))
    return out


def normalize(text: Column, pairs: Iterable[tuple[str, str]] = FOLD_PAIRS) -> Column:
    """Lower-case (locale independent) and fold, as the name matcher sees text."""
    return fold_letters(F.lower(text), pairs)


def cut_at_tab_or_cr(text: Column) -> Column:
    """The text before its first TAB or CR (a saved stage line ends there)."""
    return F.split(text, "[\t\r]", 2).getItem(0)


def searchable_region(text: Column) -> Column:
    """The part of the text after its last '$' and before its first line terminator.

    Empty when a terminator comes before the last '$'. A word only counts when it
    lies wholly inside this region.
    """
    before_terminator = F.split(text, "[" + TERMINATORS + "]", 2).getItem(0)
    dollar_after = F.position(F.lit("$"), text, F.length(before_terminator) + 1) > 0
    return F.when(dollar_after, F.lit("")).otherwise(
        F.substring_index(before_terminator, "$", -1)
    )


def _is_plain(text: Column, also: str = "") -> Column:
    """Whether a text is its own searchable region: it holds no '$', no line terminator and none of `also`."""
    return ~text.rlike("[$" + also + TERMINATORS + "]")


def escape_regex_literal(word: str) -> str:
    """Escape ASCII punctuation so a word is matched literally by Java and RE2."""
    return re.sub(r"([!-/:-@\[-`{-~])", r"\\\1", word)


def whole_word_pattern(words: Iterable[str]) -> str:
    """Regex finding any of the words with a word boundary on both sides.

    Nonspacing marks may sit between the boundary and the word, so a word right
    after an emoji's variation selector still counts.
    """
    alternatives = "|".join(escape_regex_literal(w) for w in words)
    return r"(?:\A|[^" + WORD_CHARS + r"])\p{Mn}*(?:" + alternatives + r")(?:[^" + WORD_CHARS + r"]|\z)"


def has_goal_word(text: Column, words: Iterable[str] = GOAL_WORDS, compat: bool = True) -> Column:
    """True when a goal word occurs as a whole word in lower(text).

    With compat (the default) only the searchable region counts: after the last '$'
    and before the first line terminator. Without it the whole text is searched.
    """
    low = F.lower(text)
    pattern = whole_word_pattern(words)
    if not compat:
        return low.rlike(pattern)
    # Most texts are plain, and finding the region takes longer than searching it.
    return F.when(_is_plain(text), low.rlike(pattern)).otherwise(searchable_region(low).rlike(pattern))


def has_scoreline(text: Column, compat: bool = True) -> Column:
    """True when the text holds a scoreline; with compat, only if it has no line terminator."""
    found = text.rlike(SCORELINE)
    return found & ~text.rlike("[" + TERMINATORS + "]") if compat else found


def name_search_text(
    text: Column, pairs: Iterable[tuple[str, str]] = FOLD_PAIRS, compat: bool = True
) -> Column:
    """The text the name matcher searches: normalized, and with compat first cut at TAB/CR
    and then limited to the searchable region."""
    if not compat:
        return normalize(text, pairs)
    pairs = tuple(pairs)
    region = searchable_region(normalize(cut_at_tab_or_cr(text), pairs))
    if any(re.search(r"[$\t\r\x85\u2028\u2029]", dst) for _, dst in pairs):
        return region  # folding may end the region
    return F.when(_is_plain(text, r"\t"), normalize(text, pairs)).otherwise(region)


def tokens(text: Column) -> Column:
    """Distinct word tokens of a text, the equi-join keys of the alias join."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(TOKEN), 0))


def first_token(text: Column) -> Column:
    """The first word token of a text, '' when it has none."""
    return F.regexp_extract(text, TOKEN, 0)


def whole_word_in(text: Column, word: Column) -> Column:
    """Row-wise whole-word test of a literal word column against a text column."""
    escaped = F.regexp_replace(word, r"([!-/:-@\[-`{-~])", r"\\$1")
    pattern = F.concat(
        F.lit(r"(?:\A|[^" + WORD_CHARS + r"])\p{Mn}*(?:"),
        escaped,
        F.lit(r")(?:[^" + WORD_CHARS + r"]|\z)"),
    )
    return F.regexp_like(text, pattern)

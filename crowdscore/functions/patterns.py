"""Fixed values that decide what counts as a goal word, a word and a folded letter.

These values define the matching rules, so changing one changes results.
"""

# Goal words, one per language, matched as whole words in lower-cased text:
# Portuguese/Spanish, English, Thai, German, Japanese, Dutch.
GOAL_WORDS = ("gol", "goal", "ประตู", "tor", "ゴール", "doelpunt")

# Letter folding applied after lower-casing, in this order (exactly ten pairs).
FOLD_PAIRS = (
    ("ü", "ue"),
    ("ö", "oe"),
    ("ā", "ae"),
    ("ë", "e"),
    ("é", "e"),
    ("è", "e"),
    ("á", "a"),
    ("à", "a"),
    ("ç", "c"),
    ("ù", "u"),
)

# Scorer written for a bucket whose winner has too few votes.
SENTINEL = "NO REAL GOAL"

# Smallest winning vote count that is trusted as a real goal.
MIN_VOTES = 3

# Width of the tumbling time bucket, in minutes.
BUCKET_MINUTES = 5

# Word characters: letters, decimal digits, nonspacing marks and underscore
# (the body of a regex character class, usable by Java and RE2 regexes).
WORD_CHARS = r"\p{L}\p{Nd}\p{Mn}_"

# Line terminators that end the searchable part of a text (character-class body).
TERMINATORS = r"\r\x{85}\x{2028}\x{2029}"

# A scoreline: ASCII digit, '-' or ' - ', ASCII digit.
SCORELINE = r"[0-9](?:-| - )[0-9]"

# A token: a letter, digit or underscore, then any word characters.
TOKEN = r"[\p{L}\p{Nd}_][" + WORD_CHARS + r"]*"

# The accepted tweet date form, e.g. 'Thu Jul 03 05:17:20 +0000 2031'.
CREATED_AT_FORM = (
    r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) "
    r"(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec) "
    r"[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}\z"
)

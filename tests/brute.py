"""A slow, obviously-correct model of the goal pipeline, for comparison in tests.

It decodes with Python's json module, matches with whole-string regexes (one per
roster alias, a theta join) and counts with plain dictionaries. It shares no code
with the library.
"""

from __future__ import annotations

import json
from collections import Counter, defaultdict
from datetime import datetime, timezone

import unicodedata

import regex

W = r"\p{L}\p{Nd}\p{Mn}_"
N = "\n\r\x85\u2028\u2029"
GOALS = ["gol", "goal", "ประตู", "tor", "ゴール", "doelpunt"]
KEYWORD = regex.compile(
    r"\A(?:[^" + N + r"]*[^" + W + N + r"])?\p{Mn}*(?:" + "|".join(GOALS) + r")(?:[^" + W + r"$][^$]*)?\Z",
    regex.DOTALL,
)
SCORE = regex.compile(r"\A[^" + N + r"]*[0-9](?:-| - )[0-9][^" + N + r"]*\Z", regex.DOTALL)
FOLD = [("ü", "ue"), ("ö", "oe"), ("ā", "ae"), ("ë", "e"), ("é", "e"), ("è", "e"), ("á", "a"), ("à", "a"), ("ç", "c"), ("ù", "u")]
DAYS = {"Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun"}
SENTINEL = "NO REAL GOAL"


def _no_constants(name):
    raise ValueError(name)


def decode(value):
    try:
        obj = json.loads(value, parse_constant=_no_constants)
    except (ValueError, RecursionError):
        return "malformed", None
    if not isinstance(obj, dict):
        return "not_object", None
    return "object", obj


def parse_date(s):
    if not isinstance(s, str) or len(s) != 30 or s[:3] not in DAYS or s[3] != " ":
        return None
    if not regex.fullmatch(r"[A-Z][a-z]{2} [0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4} [0-9]{4}", s[4:]):
        return None
    try:
        return datetime.strptime(s[4:], "%b %d %H:%M:%S %z %Y").astimezone(timezone.utc)
    except ValueError:
        return None


def bucket(ts, minutes=5):
    start = ts.replace(minute=ts.minute - ts.minute % minutes, second=0, microsecond=0)
    return start.strftime("%Y%m%d%H") + str(start.minute // minutes), start


def normalize(text):
    t = text.lower()
    for a, b in FOLD:
        t = t.replace(a, b)
    return t


def is_goal(flat):
    return bool(KEYWORD.search(flat.lower())) or bool(SCORE.search(flat))


def searched_text(text):
    cut = regex.split(r"[\t\r]", text, maxsplit=1)[0]
    t = normalize(cut)
    return t


def _is_word(ch):
    cat = unicodedata.category(ch)
    return cat.startswith("L") or cat == "Nd" or cat == "Mn" or ch == "_"


def alias_occurs(alias, text):
    """Scan every occurrence of alias; check both boundaries, no '$' after, no terminator before."""
    start = text.find(alias)
    while start >= 0:
        end = start + len(alias)
        i = start - 1
        while i >= 0 and unicodedata.category(text[i]) == "Mn":
            i -= 1
        left_ok = i < 0 or not _is_word(text[i])
        right_ok = end == len(text) or not _is_word(text[end])
        if left_ok and right_ok and "$" not in text[end:] and not any(t in text[:start] for t in "\x85\u2028\u2029"):
            return True
        start = text.find(alias, start + 1)
    return False


def roster_records(content):
    recs = [r for r in regex.split(r"\r\n|\r|\n", content) if r.strip() != ""]
    out = []
    for i, r in enumerate(recs, 1):
        f = r.split(";")
        name = regex.sub(" {2,}", " ", f[0].strip())
        country = regex.sub(" {2,}", " ", f[1].strip()) if len(f) > 1 else None
        out.append((i, name, country))
    return out


def aliases(records):
    out = []
    for pos, name, _ in records:
        toks = name.split(" ")
        sur = normalize(toks[-1])
        if sur:
            out.append((pos, "surname", sur, name))
        if len(toks) >= 2 and normalize(toks[0]):
            out.append((pos, "first_name", normalize(toks[0]), name))
    return out


def detect(lines):
    """lines: iterable of (line_id, value) -> {line_id: (bucket_key, bucket_start, flat_text)}."""
    out = {}
    for lid, value in lines:
        shape, obj = decode(value)
        if shape != "object" or not isinstance(obj.get("text"), str):
            continue
        flat = obj["text"].replace("\n", " ")
        if not is_goal(flat):
            continue
        ts = parse_date(obj.get("created_at"))
        if ts is None:
            continue
        key, start = bucket(ts)
        out[lid] = (key, start, flat)
    return out


def mentions(goal, alias_rows):
    out = set()
    for lid, (_, _, text) in goal.items():
        s = searched_text(text)
        for pos, tier, alias, _ in alias_rows:
            if alias_occurs(alias, s):
                out.add((lid, pos, tier, alias))
    return out


def votes(goal, alias_rows):
    by_line = defaultdict(list)
    names = {}
    for pos, tier, alias, name in alias_rows:
        names[pos] = name
    for lid, pos, tier, _ in mentions(goal, alias_rows):
        by_line[lid].append((0 if tier == "surname" else 1, pos))
    out = {}
    for lid, cands in by_line.items():
        tier, pos = min(cands)
        out[lid] = (goal[lid][0], pos, names[pos], "surname" if tier == 0 else "first_name")
    return out


def elect(vote_rows, min_votes=3):
    """vote_rows: iterable of (bucket_key, player) -> {bucket_key: (scorer, votes)}."""
    per = defaultdict(Counter)
    for b, p in vote_rows:
        per[b][p] += 1
    out = {}
    for b, c in per.items():
        top = max(c.values())
        name = min(p for p, v in c.items() if v == top)
        out[b] = (name if top >= min_votes else SENTINEL, top)
    return out


def leaderboard(scorers):
    c = Counter(s for s, _ in scorers.values())
    rows = sorted(c.items(), key=lambda kv: (kv[1], kv[0].encode("utf-8")))
    return [(s, g, i) for i, (s, g) in enumerate(rows, 1)]

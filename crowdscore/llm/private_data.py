"""Personal data in texts: fixed patterns, and a semi-Markov random field for other forms.

The patterns find what has one agreed written form. The random field looks at the places
around digits and at-signs: it scores every whole span there, by what the span as a whole
is like (how many digits and groups, a valid check digit, what stands beside it), and
dynamic programming picks the boundaries and kinds that together score best. Spans have a
bounded length. It finds forms without a fixed pattern, such as phone numbers in national
writing or "name (at) host (dot) org"; the patterns' own finds always stay.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crowdscore.llm.tables import table

KINDS = ("email", "ip", "card", "phone")
Span = tuple[int, int, str]

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
# A run of digits that fails from its first digit fails from the others too.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of the others."""
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * v, 10)) for v in values[1::2])) % 10 == 0


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of everything in a fixed form, by start and then kind.

    Within a kind, matches go from left to right without overlap; one that fails its check
    is dropped and not tried again from a later start.
    """
    found: list[Span] = []
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in _LOCAL:
            start -= 1
        if start < at and (m := _DOMAIN.match(text, at + 1)):
            free = m.end()
            found.append((start, free, "email"))
        at = text.find("@", max(free, at + 1))
    for m in _IP.finditer(text):
        if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split(".")):
            found.append((*m.span(), "ip"))
    for m in _CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append((*m.span(), "card"))
    for m in _PHONE.finditer(text) if "+" in text else ():
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((*m.span(), "phone"))
    return sorted(found, key=_order)


def _order(span: Span) -> tuple:
    return span[0], KINDS.index(span[2]), span[1]


def written(spans: list[Span]) -> str:
    """kind:start:end of each span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


# A place to look at: words with a digit or an at-sign, and one word between two such.
_HOT = r"[^\s]*[0-9@][^\s]*|[\[(]at[\])]|[\[(]dot[\])]"
_PLACE = re.compile(rf"(?:[A-Za-z.]{{1,40}} )?(?<!\S)(?:{_HOT})(?: (?:[A-Za-z.]{{1,40}} )?(?:{_HOT}))*+(?: [A-Za-z]{{1,40}})?")
_ATOM = re.compile(r"[A-Za-z]+|[0-9]+|.", re.S)
MAX_ATOMS = 24
# Candidates are made for this many first atoms at a time, which bounds memory in long places.
_STEP = 400


def _candidates(atoms: list[str], start: int, stop: int) -> list[tuple[int, int, tuple[str, ...]]]:
    """(first, end, features) of each span that could be an entity and begins in atoms[start:stop]."""
    found = []
    for i, first in enumerate(atoms[start:stop], start):
        if not (first[0].isascii() and first[0].isalnum() or first in "+("):
            continue
        before = atoms[i - 1] if i else " "
        text, digits, groups, letters, at = "", "", 0, 0, ""
        for j in range(i, min(i + MAX_ATOMS, len(atoms))):
            atom = atoms[j]
            if atom in "\n\r\t" or not atom.isascii():
                break
            text += atom
            if atom[0].isdigit():
                digits += atom
                groups += 1
                if len(digits) > 19:
                    break
            elif atom[0].isalpha():
                letters += atom not in ("at", "dot")
                at = at or ("word" if atom == "at" and i < j and atoms[j - 1] in "([" else "")
            else:
                at = "sign" if atom == "@" else at
                continue
            if not at and (len(digits) < 4 or letters > 1):
                continue
            after = atoms[j + 1] if j + 1 < len(atoms) else " "
            dots = text.count(".") + text.count("dot")
            own = [
                "any",
                f"at {at} {min(dots, 2)}",
                f"at {at} spaces {min(text.count(' '), 5)}",
                f"letters {min(letters, 3)}",
                "joined before" if before[-1].isalnum() or before in "-_./@+%" else "free before",
                "joined after" if after[0].isalnum() or after in "-_/@" else "free after",
                f"starts {first if first in '+(' else 'plain'}",
            ]
            if after == "." and j + 2 < len(atoms) and atoms[j + 2][0].isalnum():
                own.append("goes on")
            if not at:
                own.append(f"digits {len(digits)}")
                own.append(f"groups {min(groups, 5)}")
                own.append(f"digits {len(digits)} groups {min(groups, 5)}")
                if groups == 4 and text.count(".") == 3 and all(int(p or 999) < 256 for p in re.split(r"\D+", text)[:4]):
                    own.append("four bytes")
                if len(digits) > 13:
                    own.append("check digit" if passes_luhn(digits) else "no check digit")
                own.append("separators " + "".join(sorted(set(re.sub(r"[A-Za-z0-9]", "", text)))))
            found.append((i, j + 1, tuple(own)))
    return found


class SpanField:
    """Weights of span features per kind, and the best labelling of a place."""

    def __init__(self) -> None:
        self.weights: dict[str, np.ndarray] = {}
        self._none = np.zeros(len(KINDS))

    def scores(self, candidates: list) -> np.ndarray:
        get = self.weights.get
        return np.array([sum((get(f, self._none) for f in fs), self._none) for _, _, fs in candidates])

    def best(self, atoms: list[str]) -> list[tuple[int, int, str]]:
        """The non-overlapping spans with the highest total score; what is in none scores 0."""
        n, settled = len(atoms), 0
        value: list[float] = [0.0] * (n + 1)
        chosen: list[tuple[int, str] | None] = [None] * (n + 1)

        def settle(end: int) -> None:
            """Make the values up to end final: all spans that end there are known."""
            nonlocal settled
            while settled < end:
                settled += 1
                if value[settled - 1] >= value[settled]:
                    value[settled], chosen[settled] = value[settled - 1], None

        for at in range(0, n, _STEP):
            candidates = _candidates(atoms, at, at + _STEP)
            if not candidates:
                continue
            scores = self.scores(candidates)
            for (start, end, _), kind, score in zip(candidates, scores.argmax(axis=1), scores.max(axis=1).tolist(), strict=True):
                settle(start)
                if value[start] + score > value[end]:
                    value[end], chosen[end] = value[start] + score, (start, KINDS[kind])
        settle(n)
        spans, end = [], n
        while end:
            if (span := chosen[end]) is None:
                end -= 1
            else:
                spans.append((span[0], end, span[1]))
                end = span[0]
        return spans[::-1]

    def expected(self, n: int, candidates: list) -> np.ndarray:
        """Probability of each candidate with each kind, over all labellings (forward and backward sums)."""
        scores = self.scores(candidates)
        starting: dict[int, list[int]] = {}
        ending: dict[int, list[int]] = {}
        for c, (start, end, _) in enumerate(candidates):
            starting.setdefault(start, []).append(c)
            ending.setdefault(end, []).append(c)
        whole = np.logaddexp.reduce(scores, axis=1)
        ahead, behind = [0.0] * (n + 1), [0.0] * (n + 1)
        for i in range(1, n + 1):
            ahead[i] = float(np.logaddexp.reduce([ahead[i - 1], *(ahead[candidates[c][0]] + whole[c] for c in ending.get(i, ()))]))
        for i in range(n - 1, -1, -1):
            behind[i] = float(np.logaddexp.reduce([behind[i + 1], *(behind[candidates[c][1]] + whole[c] for c in starting.get(i, ()))]))
        around = np.array([ahead[s] + behind[e] for s, e, _ in candidates]) - ahead[n]
        return np.exp(np.minimum(scores + around[:, None], 0))

    def fit(self, examples: list[tuple[str, list[Span]]], passes: int = 12, rate: float = 0.5) -> SpanField:
        """Maximise the likelihood of the labelled spans, with steps that shrink per weight."""
        known = []
        for text, spans in examples:
            atoms = _ATOM.findall(text)
            ends = np.cumsum([0, *map(len, atoms)]).tolist()
            candidates = _candidates(atoms, 0, len(atoms))
            true = {(s, e): KINDS.index(k) for s, e, k in spans}
            if candidates:
                labels = [true.get((ends[i], ends[j])) for i, j, _ in candidates]
                known.append((len(atoms), candidates, labels))
        past: dict[str, np.ndarray] = {}
        for _ in range(passes):
            for n, candidates, labels in known:
                error = -self.expected(n, candidates)
                for c, k in enumerate(labels):
                    if k is not None:
                        error[c, k] += 1
                for (_, _, fs), e in zip(candidates, error, strict=True):
                    if np.abs(e).max() > 1e-3:
                        for f in fs:
                            past[f] = past.get(f, 1e-6) + e * e
                            self.weights[f] = self.weights.get(f, self._none) + rate * e / np.sqrt(past[f])
        return self

    def spans(self, text: str) -> list[Span]:
        """The entities that the field finds in a text."""
        found = []
        for m in _PLACE.finditer(text):
            atoms = _ATOM.findall(m[0])
            ends = np.cumsum([m.start(), *map(len, atoms)]).tolist()
            found += [(ends[i], ends[j], k) for i, j, k in self.best(atoms)]
        return found


def labelled_lines(count: int = 700, seed: int = 11) -> list[tuple[str, list[Span]]]:
    """Lines with their entities, to learn from. All names and numbers are made up by rule.

    Half hold an entity; the others hold what is easily mistaken for one: dates, prices,
    versions, order numbers, keys and measurements.
    """
    rng = random.Random(seed)
    digits = lambda n: "".join(rng.choices("0123456789", k=n))
    word = lambda: "".join(rng.choices("abcdefghilmnoprstuvw", k=rng.randint(2, 9)))

    def card() -> str:
        body = "4" + digits(14)
        full = next(body + d for d in "0123456789" if passes_luhn(body + d))
        return rng.choice([full, " ".join(re.findall("....", full)), "-".join(re.findall("....", full))])

    good = [
        ("email", lambda: f"{word()}.{digits(2)}@{word()}.example.com"),
        ("email", lambda: f"{word()}@{word()}.org"),
        ("email", lambda: f"{word()} (at) {word()} (dot) org"),
        ("email", lambda: f"{word()} [at] {word()} [dot] com"),
        ("ip", lambda: ".".join(str(rng.randint(0, 255)) for _ in range(4))),
        ("card", card),
        ("phone", lambda: f"+1 ({digits(3)}) 555-{digits(4)}"),
        ("phone", lambda: f"+{rng.randint(20, 99)} {digits(3)} {digits(3)} {digits(4)}"),
        ("phone", lambda: f"({digits(3)}) 555-{digits(4)}"),
        ("phone", lambda: f"{rng.randint(200, 999)}-555-{digits(4)}"),
    ]
    bad = [
        lambda: f"{rng.randint(1900, 2099)}-{rng.randint(10, 12)}-{rng.randint(10, 28)}",
        lambda: f"{rng.randint(10, 28)}.{rng.randint(10, 12)}.{rng.randint(1900, 2099)}",
        lambda: f"{rng.randint(1900, 2050)}-{rng.randint(1900, 2050)}",
        lambda: f"{rng.randint(1, 999)},{digits(3)}.{digits(2)}",
        lambda: f"{rng.randint(1, 9)}.{rng.randint(0, 30)}.{digits(4)}",
        lambda: f"{rng.randint(1, 9)}.{digits(1)}.{digits(1)}.{digits(1)}.{digits(1)}.{digits(1)}",
        lambda: ".".join(str(x) for x in rng.sample([rng.randint(256, 999), *rng.choices(range(256), k=3)], 4)),
        lambda: digits(rng.randint(4, 15)),
        lambda: next(x for x in iter(lambda: digits(16), "") if not passes_luhn(x)),
        lambda: "".join(rng.choices("0123456789abcdef", k=rng.randint(12, 40))),
        lambda: f'{word()} = "{"".join(rng.choices("0123456789abcdef", k=32))}"',
        lambda: "-".join("".join(rng.choices("0123456789abcdef", k=k)) for k in (8, 4, 4, 4, 12)),
        lambda: f"{digits(2)}:{digits(2)}:{digits(2)}",
        lambda: f"@{word()}{digits(3)}",
        lambda: f"{digits(3)}-{digits(1)}-{digits(5)}-{digits(3)}-{digits(1)}",
        lambda: " ".join(digits(rng.randint(1, 4)) for _ in range(rng.randint(2, 7))),
        lambda: f"http://{word()}.org/{word()}/{digits(8)}?id={digits(5)}",
        lambda: f"AKIA{digits(12)}{word()}",
    ]
    lines = []
    for _ in range(count):
        before, after = f"{word()} ", rng.choice(["", ".", ",", f" {word()}", f". {word()}"])
        if rng.random() < 0.5:
            kind, make = rng.choice(good)
            entity = make()
            lines.append((before + entity + after, [(len(before), len(before) + len(entity), kind)]))
        else:
            lines.append((before + rng.choice(bad)() + after, []))
    return lines


def find_private_data(docs: DataFrame, field: SpanField) -> DataFrame:
    """Personal data of every row's whole text, null reading as empty.

    doc_id; n_email, n_ip, n_card, n_phone and base_sha256 of what the patterns find;
    spans: these and what the random field adds where no pattern has found anything.
    Offsets count code points, the end excluded.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        clue = re.compile(r"[0-9@]|[\[(]at[\])]")
        nothing = hashlib.sha256(b"").hexdigest()
        for batch in batches:
            rows = []
            for cell in batch.column(1):
                text = cell.as_py() or ""
                if not clue.search(text):
                    rows.append((0, 0, 0, 0, nothing, ""))
                    continue
                base = pattern_spans(text)
                more = [s for s in field.spans(text) if not any(s[0] < e and b < s[1] for b, e, _ in base)]
                kinds = [k for _, _, k in base]
                digest = hashlib.sha256(written(base).encode()).hexdigest()
                rows.append((*map(kinds.count, KINDS), digest, written(sorted(base + more, key=_order))))
            columns = list(zip(*rows, strict=True)) if rows else [()] * 6
            types = [pa.int64()] * 4 + [pa.string()] * 2
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(columns, types, strict=True))],
                ["doc_id", *(f"n_{k}" for k in KINDS), "base_sha256", "spans"],
            )

    kind = "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, kind)


def private_data_report(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in the folder's documents."""
    return find_private_data(table(spark, folder, "documents"), SpanField().fit(labelled_lines()))

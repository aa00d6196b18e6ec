"""Removes passages that already stood in an earlier document, or earlier in the same one.

Documents are dealt into parts of a few megabytes. Short phrases, chosen by their own
content so that every longer passage holds one, tell which passages parts have in common.
Each part compiles the phrases it shares into an Aho-Corasick automaton and streams its
documents through it. Only around the occurrences found that way are whole windows compared
across parts. Whatever repeats inside one part is settled there, so however common a passage
is, at most one row for each part moves.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crowdscore.llm.tables import table
from crowdscore.llm.words import distinct, shingles

# Words in a row that must repeat to be removed, and words in a phrase that leads to them.
WINDOW = 20
PHRASE = 8

# Text that one task holds at a time, as long as no single document is longer.
PART_BYTES = 4 << 20


class _WordHashes(dict):
    """Hash of each word, computed once per part."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def _documents(part: pa.Table) -> Iterator[tuple[int, list[bytes], np.ndarray]]:
    """Row, words and word hashes of each document, by doc_id (null first) and then by text."""
    ids, texts = part.column("doc_id").to_pylist(), part.column("text").to_pylist()
    hashes = _WordHashes()
    for row in sorted(range(len(ids)), key=lambda i: (ids[i] is not None, ids[i] or 0, texts[i] or "")):
        # Bytes are split at space and \t \n \v \f \r, and nowhere inside a character.
        words = (texts[row] or "").encode().split()
        yield row, words, np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))


def _runs(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of all runs of `size` words; none if there are fewer words."""
    return shingles(hashes, size) if len(hashes) >= size else hashes[:0]


def _column(part: int, found: np.ndarray, name: str) -> pa.Table:
    return pa.table({"part": pa.array([part] * len(found), pa.int32()), name: found.view(np.int64)})


def _leading_phrases(window: int, phrase: int):
    """The phrases of a part that lead to its windows: in each window, the one with the smallest hash."""

    def choose(part: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for _, _, hashes in _documents(part):
            if len(hashes) >= window:
                inside = np.lib.stride_tricks.sliding_window_view(_runs(hashes, phrase), window - phrase + 1)
                found.append(distinct(inside.min(axis=1)))
        return _column(part.column("part")[0].as_py(), distinct(np.concatenate(found)), "phrase")

    return choose


def _automaton(documents: list, phrases: np.ndarray, size: int) -> ahocorasick.Automaton:
    """An automaton of the phrases, spelt as they stand in the documents."""
    machine, phrases = ahocorasick.Automaton(), np.sort(phrases)
    for _, words, hashes in documents:
        runs = _runs(hashes, size)
        near = phrases[np.minimum(np.searchsorted(phrases, runs), len(phrases) - 1)]
        for i in np.flatnonzero(near == runs):
            machine.add_word(f" {b' '.join(words[i : i + size]).decode()} ", size)
    machine.make_automaton()
    return machine


def _occurrences(machine: ahocorasick.Automaton, words: list[bytes], size: int) -> np.ndarray:
    """The words at which phrases of the automaton start."""
    text = f" {b' '.join(words).decode()} "
    ends = np.fromiter((end for end, _ in machine.iter(text)), np.int64)
    gaps = np.flatnonzero(np.frombuffer(text.encode("utf-32-le"), np.uint32) == ord(" "))
    return np.searchsorted(gaps, ends) - size


def _covered(starts: np.ndarray, before: int, after: int, n: int) -> np.ndarray:
    """Which of n places lie from `before` places before a start to `after` places after it."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, np.clip(starts - before, 0, n), 1)
    np.add.at(steps, np.clip(starts + after + 1, 0, n), -1)
    return np.cumsum(steps)[:n] > 0


def _shared_windows(window: int, phrase: int, kind: pa.DataType):
    """The windows of a part around phrases that other parts have too, each with its first document."""

    def locate(part: pa.Table, shared: pa.Table) -> pa.Table:
        windows, rows = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
        if part.num_rows and shared.num_rows:
            documents = [d for d in _documents(part) if len(d[1]) >= window]
            phrases = shared.column("phrase").to_numpy().view(np.uint64)
            machine = _automaton(documents, phrases, phrase)
            for row, words, hashes in documents:
                near = _covered(_occurrences(machine, words, phrase), window - phrase, 0, len(words) - window + 1)
                windows.append(_runs(hashes, window)[near])
                rows.append(np.full(len(windows[-1]), row))
        found, first = np.unique(np.concatenate(windows), return_index=True)
        number = part.column("part")[0].as_py() if part.num_rows else 0
        ids = part.column("doc_id").take(pa.array(np.concatenate(rows)[first])).cast(kind)
        return _column(number, found, "window").append_column("doc_id", ids)

    return locate


def _without_repeats(window: int):
    """Each document of a part without the words of windows that started earlier, here or in another part."""

    def remove(part: pa.Table, elsewhere: pa.Table) -> pa.Table:
        documents = list(_documents(part)) if part.num_rows else []
        windows = [_runs(hashes, window) for _, _, hashes in documents]
        every = np.concatenate([np.zeros(0, np.uint64), *windows])
        again = np.isin(every, elsewhere.column("window").to_numpy().view(np.uint64))
        seen = np.ones(len(every), bool)
        seen[np.unique(every, return_index=True)[1]] = False
        again |= seen
        texts, removed, at = [], [], 0
        for (_, words, _), found in zip(documents, windows):
            gone = _covered(np.flatnonzero(again[at : at + len(found)]), 0, window - 1, len(words))
            at += len(found)
            texts.append(b" ".join(w for w, g in zip(words, gone.tolist()) if not g).decode())
            removed.append(int(gone.sum()))
        order = pa.array([row for row, _, _ in documents], pa.int64())
        return pa.table(
            {
                "doc_id": part.column("doc_id").take(order),
                "text": pa.array(texts, pa.string()),
                "n_words": pa.array([len(words) for _, words, _ in documents], pa.int64()),
                "n_removed": pa.array(removed, pa.int64()),
            }
        )

    return remove


def _part(doc_id: Column, text: Column, parts: int) -> Column:
    """The part of a document. Rows without an id are dealt by their text."""
    return F.pmod(F.coalesce(F.xxhash64(F.when(doc_id.isNotNull(), doc_id)), F.lit(0)) + F.when(doc_id.isNull(), F.crc32(text.cast("binary"))).otherwise(0), F.lit(parts)).cast("int")


def drop_repeated_passages(docs: DataFrame, window: int = WINDOW, phrase: int = PHRASE, part_bytes: int = PART_BYTES) -> DataFrame:
    """doc_id, text, n_words and n_removed, one row per row of docs (doc_id, text).

    A word goes if it lies in `window` words in a row that also start earlier: in a document
    with a smaller doc_id or further up in the same one. Passages are judged as they stand
    in docs. The words that stay are joined by one space. A null text has no words. Rows
    that share a doc_id are ordered by text, and rows without one come before all others.
    Other columns are ignored. Equal windows are told by 64-bit hashes.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    number = _part(F.col("doc_id"), F.coalesce("text", F.lit("")), size // part_bytes + 1)
    kind = docs.schema["doc_id"].dataType.simpleString()
    # The plan reads these rows three times, but they are dealt out once.
    parts = docs.select(number.alias("part"), "doc_id", "text").groupBy("part")
    phrases = parts.applyInArrow(_leading_phrases(window, phrase), "part int, phrase long")
    same = Window.partitionBy("phrase")
    shared = phrases.select("*", F.min("part").over(same).alias("first"), F.max("part").over(same).alias("last"))
    windows = parts.cogroup(shared.where("first < last").select("part", "phrase").groupBy("part")).applyInArrow(
        _shared_windows(window, phrase, docs.select("doc_id").limit(0).toArrow().schema.field(0).type), f"part int, window long, doc_id {kind}"
    )
    first = F.min(F.struct("doc_id", "part")).over(Window.partitionBy("window"))
    elsewhere = windows.select("part", "window", first.alias("first")).where("first.part <> part").select("part", "window")
    return parts.cogroup(elsewhere.groupBy("part")).applyInArrow(
        _without_repeats(window), f"doc_id {kind}, text string, n_words long, n_removed long"
    )


def repeated_passage_report(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of the folder's documents: doc_id, n_words, n_removed and the SHA-256 of the kept text."""
    kept = drop_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))

"""Phrases whose words occur together more often than their parts suggest.

Counting goes over suffixes: the words from a position to the end of its
piece of text, cut at the greatest phrase length. Each task sends the
suffixes it has read, equal ones once with their number, to the route of
their two leading words. So all occurrences of a phrase meet in one place,
and no single word, however common, fills a route.

There pointers to the suffixes are sorted by multikey quicksort, word by
word: those equal in all words so far are a phrase, and their number is its
count. A part of the pointers with fewer occurrences than asked for is left
unsorted, since no phrase in it can reach that number.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.common import saved

#: Phrases have two to this many words, and occur at least so often.
MAX_WORDS, LEAST_COUNT = 3, 10
#: A phrase goes when a longer one that holds it has at least this share of its occurrences, in hundredths.
COVERED_PERCENT = 50
SCORE_SCALE = 1_000_000
#: Words that a task reads before it sends their suffixes on, and bytes of text whose suffixes share a route.
BLOCK_WORDS, ROUTE_BYTES = 1_500_000, 12_000_000
#: Packed rows are long, and readers load a row group at once, so groups are small and checked after a few rows.
_SMALL_ROW_GROUPS = {"parquet.block.size": 8 << 20, "parquet.block.size.row.check.min": 4, "parquet.page.size.row.check.min": 4}

_BREAKS = re.compile(rb"[.,;:!?\x0A-\x0D]+")
#: A word of its own between pieces; no real word holds the character.
_BREAK = b"."


class _Vocabulary(dict):
    """Numbers of words in order of appearance; the break is 0."""

    def __init__(self):
        super().__init__({_BREAK: 0})

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


def _suffixes(words: np.ndarray, max_words: int) -> np.ndarray:
    """One row for each depth and one column for each suffix of two words or more; 0 after its last word."""
    padded = np.concatenate([words, np.zeros(max_words, np.int32)])
    starts = np.flatnonzero((padded[:-1] > 0) & (padded[1:] > 0))
    rows = [padded[starts + depth] for depth in range(max_words)]
    for depth in range(2, max_words):
        rows[depth] *= rows[depth - 1] > 0
    return np.stack(rows)


def _collapsed(suffixes: np.ndarray, routes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct suffixes sorted by route, their routes and how often each occurs."""
    order = np.lexsort((*suffixes[::-1], routes))
    suffixes, routes = suffixes[:, order], routes[order]
    new = np.ones(len(order), bool)
    new[1:] = (suffixes[:, 1:] != suffixes[:, :-1]).any(axis=0)
    first = np.flatnonzero(new)
    return suffixes[:, first], routes[first], np.diff(first, append=len(order))


def _row(route: int | None, words: np.ndarray, suffixes: np.ndarray, counts: np.ndarray) -> tuple:
    """Words and numbers, compressed, since they are both stored and shuffled."""
    parts = b" ".join(words), suffixes.astype(np.int32).tobytes(), counts.astype(np.int32).tobytes()
    return route, *map(zstandard.compress, parts)


def _numbers(packed: pa.BinaryScalar) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(packed.as_py()), np.int32)


def _words(packed: pa.BinaryScalar) -> list[bytes]:
    return zstandard.decompress(packed.as_py()).split(b" ")


def _packed(vocabulary: _Vocabulary, numbers: np.ndarray, max_words: int, routes: int) -> Iterator[tuple]:
    """Rows (route, words, suffixes, counts) of one block of text; the row without a route counts single words."""
    words = np.array(list(vocabulary), object)
    if len(words) > 1:
        yield _row(None, words[1:], np.zeros(0), np.bincount(numbers, minlength=len(words))[1:])
    hashes = np.array([zlib.crc32(word) for word in words], np.uint64)
    found = _suffixes(numbers, max_words)
    found, route, counts = _collapsed(found, (hashes[found[0]] * np.uint64(2654435761) + hashes[found[1]]) % np.uint64(routes))
    edges = np.flatnonzero(np.diff(route, prepend=-1, append=-1)) if len(route) else []
    renumbered = np.zeros(len(words), np.int32)
    for at, end in zip(edges[:-1], edges[1:], strict=True):
        part = found[:, at:end]
        there = np.zeros(len(words), bool)
        there[part] = True
        there[0] = False
        renumbered[there] = np.arange(1, there.sum() + 1)
        yield _row(int(route[at]), words[there], renumbered[part], counts[at:end])


def _blocks(docs: DataFrame, group: str, max_words: int, routes: int) -> DataFrame:
    """The suffixes of all texts, packed by group and route."""
    types = [pa.string(), pa.int64(), pa.binary(), pa.binary(), pa.binary()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read: dict[str, tuple[_Vocabulary, list[np.ndarray]]] = {}

        def sent() -> Iterator[pa.RecordBatch]:
            for key, (vocabulary, numbers) in read.items():
                rows = [(key, *row) for row in _packed(vocabulary, np.concatenate(numbers), max_words, routes)]
                if not rows:
                    continue
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=["key", "route", "words", "suffixes", "counts"])
            read.clear()

        held = 0
        for batch in batches:
            for key, text in zip(batch.column("key").to_pylist(), batch.column("text"), strict=True):
                found = _BREAKS.sub(b" . ", text.as_py().lower()).split()
                if key not in read:
                    read[key] = (_Vocabulary(), [])
                vocabulary, numbers = read[key]
                numbers += [np.fromiter(map(vocabulary.__getitem__, found), np.int32, len(found)), np.zeros(1, np.int32)]
                held += len(found)
                if held >= BLOCK_WORDS:
                    yield from sent()
                    held = 0
        yield from sent()

    texts = docs.select(F.col(group).alias("key"), F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    return texts.mapInArrow(run, "key string, route long, words binary, suffixes binary, counts binary")


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """Phrases of two words or more with at least ``least`` occurrences: a suffix that begins so, their words and number.

    ``suffixes`` has a row for each depth and 0 after a suffix's last word.
    """
    pending = [(np.arange(suffixes.shape[1]), 0)]
    while pending:
        pointers, depth = pending.pop()
        if counts[pointers].sum() < least:
            continue
        words = suffixes[depth][pointers]
        pivot = words[len(words) // 2]
        equal = pointers[words == pivot]
        if len(equal) < len(pointers):
            pending += [(pointers[words < pivot], depth), (pointers[words > pivot], depth)]
        if pivot and (number := int(counts[equal].sum())) >= least:
            if depth:
                yield int(equal[0]), depth + 1, number
            if depth + 1 < len(suffixes):
                pending.append((equal, depth + 1))


def _candidates(counts: np.ndarray, suffixes: np.ndarray, least: int) -> np.ndarray:
    """Suffixes whose first two words share a hash with at least ``least`` occurrences; all frequent phrases are among them."""
    cells = 1 << max(16, len(counts).bit_length())
    cell = (suffixes[0].astype(np.int64) * 1_000_003 + suffixes[1]) % cells
    return np.flatnonzero(np.bincount(cell, counts, cells)[cell] >= least)


def _phrases_of_route(least: int, max_words: int):
    def run(table: pa.Table) -> pa.Table:
        rows = []
        for key in table["key"].unique().to_pylist():
            vocabulary, suffixes, counts = _Vocabulary(), [], []
            same = table.filter(pc.equal(table["key"], key))
            for words, packed, number in zip(same["words"], same["suffixes"], same["counts"], strict=True):
                known = np.array([0, *map(vocabulary.__getitem__, _words(words))], np.int32)
                suffixes.append(known[_numbers(packed).reshape(max_words, -1)])
                counts.append(_numbers(number))
            found, number = np.concatenate(suffixes, axis=1), np.concatenate(counts)
            kept = _candidates(number, found, least)
            found, number, words = found[:, kept], number[kept], list(vocabulary)
            rows += [(key, b" ".join(words[w] for w in found[:length, at]).decode(), length, n)
                     for at, length, n in frequent_prefixes(found, number, least)]
        columns = zip(*rows, strict=True) if rows else [()] * 4
        return pa.table([pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.string(), pa.int32(), pa.int64()), strict=True)],
                        names=["key", "phrase", "words", "n"])
    return run


def count_phrases(docs: DataFrame, group: str, max_words: int = MAX_WORDS,
                  least: int = LEAST_COUNT) -> tuple[DataFrame, DataFrame]:
    """Counts of all single words, and of all phrases of two to ``max_words`` words found at least ``least`` times.

    ``docs`` has ``text`` and the string column ``group``, whose values are
    counted apart. Both results have ``key`` (the group), ``phrase`` (words
    joined by spaces), ``words`` and ``n``. ASCII letters count in lower case;
    phrases do not reach over ``. , ; : ! ?`` or line ends.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = saved(_blocks(docs, group, max_words, size // ROUTE_BYTES + 1), "suffixes", **_SMALL_ROW_GROUPS)

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, words, counts in zip(*(batch.column(c) for c in ("key", "words", "counts")), strict=True):
                found, number = pa.array(_words(words), pa.binary()).cast(pa.string()), _numbers(counts).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([key.as_py()] * len(found), pa.string()), found, pa.array(number)],
                                                 names=["key", "phrase", "n"])

    singles = blocks.where("route IS NULL").select("key", "words", "counts").mapInArrow(unpack, "key string, phrase string, n long")
    singles = singles.groupBy("key", "phrase").agg(F.sum("n").alias("n")).select("key", "phrase", F.lit(1).alias("words"), "n")
    phrases = blocks.where("route IS NOT NULL").groupBy("route").applyInArrow(
        _phrases_of_route(least, max_words), "key string, phrase string, words int, n long")
    return singles, phrases


def _joined(first, count):
    return F.array_join(F.slice(F.split("phrase", " "), first, count), " ")


def collocations(docs: DataFrame, group: str = "lang", top: int | None = None, max_words: int = MAX_WORDS,
                 least: int = LEAST_COUNT) -> DataFrame:
    """Phrases of every group, the most closely tied first: ``rank``, ``phrase``, ``a``, ``l``, ``r``, ``n`` and ``score``.

    A phrase with ``a`` occurrences, cut in two parts with ``l`` and ``r``
    occurrences, scores ``floor(1000000 * a * a / (l * r))``; its weakest cut
    counts, of equal ones the first. Phrases that mostly occur inside one
    longer phrase are left out. ``n`` is the number of words in the group.
    Null groups are ``und``; null and empty texts count nothing; repeated
    rows count each time; an empty table gives an empty result; other columns
    are ignored. ``top`` keeps that many phrases of each group.
    """
    texts = docs.select(F.coalesce(F.col(group).cast("string"), F.lit("und")).alias("_group"), "text")
    singles, phrases = count_phrases(texts, "_group", max_words, least)
    singles, phrases = saved(singles, "words"), saved(phrases, "phrases")
    counts = singles.where(F.col("n") >= least).union(phrases)

    cuts = phrases.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "key", "phrase", "words", F.col("n").alias("a"), "k", _joined(1, F.col("k")).alias("_left"),
        _joined(F.col("k") + 1, F.col("words")).alias("_right"))
    for side, name in (("_left", "l"), ("_right", "r")):
        cuts = cuts.join(counts.select("key", F.col("phrase").alias(side), F.col("n").alias(name)), ["key", side])
    exact = {c: F.col(c).cast("decimal(19,0)") for c in "alr"}
    cuts = cuts.withColumn("_square", exact["a"] * exact["a"]).withColumn("_parts", exact["l"] * exact["r"])
    score = F.expr(f"CAST(_square * {SCORE_SCALE} AS decimal(38,0)) div _parts")
    weakest = cuts.groupBy("key", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    longer = phrases.where("words > 2").select("key", F.col("n").alias("longer"), F.explode(F.array(
        _joined(1, F.col("words") - 1), _joined(2, F.col("words")))).alias("phrase"))
    covered = longer.groupBy("key", "phrase").agg(F.max("longer").alias("longer"))
    free = weakest.join(covered, ["key", "phrase"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED_PERCENT * F.col("a")))

    order = Window.partitionBy("key").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    ranked = free.withColumn("rank", F.row_number().over(order))
    ranked = ranked if top is None else ranked.where(F.col("rank") <= top)
    totals = singles.groupBy("key").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "key").select(
        F.col("key").alias(group), "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")

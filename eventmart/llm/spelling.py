"""Spelling variants: words one edit from a much more frequent word.

The vocabulary of a collection is counted by Spark and never gathered. Two
words one edit apart share at least half of their letters, before the edit
or behind it. So each word goes to the groups named by its two halves, and
the pairs of a group come from one small machine: the acceptor of the group's
words, a one-edit transducer and the acceptor again, started in the state
that the shared half leads to.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.automata import near_pairs
from eventmart.llm.common import saved

LEAST_LENGTH, LEAST_COUNT = 5, 3
#: A word is a variant of a near word that is at least so many times as frequent.
TIMES_AS_FREQUENT = 2
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 500_000

_WORD = re.compile("[a-zÀ-ÿ]+")


def count_words(docs: DataFrame) -> DataFrame:
    """``word`` and ``n`` for all runs of Latin letters in the ``text`` of ``docs``; only A-Z count in lower case."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()

        def counted() -> pa.RecordBatch:
            batch = pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.string()), pa.array(counts.values(), pa.int64())],
                                               names=["word", "n"])
            counts.clear()
            return batch

        for batch in batches:
            for text in batch.column("text"):
                counts.update(_WORD.findall(text.as_py().lower().decode()))
                if len(counts) > COUNTED_WORDS:
                    yield counted()
        yield counted()

    texts = docs.select(F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    return texts.mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _halves(words: DataFrame) -> DataFrame:
    """Each word under its first and its last half, for pairs whose longer word has its length or one letter more."""
    sizes = words.select("*", F.explode(F.array(F.length("word"), F.length("word") + 1)).alias("size"))
    half, length = F.floor(F.col("size") / 2).cast("int"), F.length("word")
    behind = F.col("size") - half
    first = F.struct(F.lit(True).alias("first"), F.left("word", half).alias("half"), F.substring("word", half + 1, length).alias("part"))
    last = F.struct(F.lit(False).alias("first"), F.right("word", behind).alias("half"), F.left("word", length - behind).alias("part"))
    return sizes.select("size", "n", F.explode(F.array(first, last)).alias("h")).select("size", "h.*", "n")


def near_words(words: DataFrame) -> DataFrame:
    """For every word of ``words`` (word, n) that has near ones: ``n_near``, and its most frequent near word ``form`` with ``form_n``.

    Two words are near when one inserted, deleted or replaced letter turns
    one into the other. Of equally frequent ones the first in code-point order
    counts. ``words`` has no repeats.
    """
    columns = ["size", "first", "half", "part", "n"]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in columns), strict=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for (size, first, half), members in groupby(rows(batches), lambda row: row[:3]):
            counts = {row[3]: row[4] for row in members}
            if len(counts) == 1:
                continue
            longest = size - len(half)
            near: dict[str, list] = defaultdict(list)
            for a, b in near_pairs(sorted(p for p in counts if len(p) == longest), sorted(p for p in counts if len(p) < longest)):
                if first or a != b + half[0]:  # otherwise the pair shares its first half and is found there
                    near[a].append((-counts[b], b))
                    near[b].append((-counts[a], a))
            for part, others in near.items():
                n, form = min((n, half + other if first else other + half) for n, other in others)
                found.append((half + part if first else part + half, len(others), form, -n))
            if len(found) > 10_000:
                yield batch_of(found)
                found = []
        if found:
            yield batch_of(found)

    def batch_of(found: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)], names=["word", "n_near", "form", "form_n"])

    grouped = _halves(words).repartition("size", "first", "half").sortWithinPartitions("size", "first", "half")
    near = grouped.select(*columns).mapInArrow(run, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), "form"))
    return near.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best")).select(
        "word", "n_near", "best.form", (-F.col("best.n")).alias("form_n"))


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``: where following ``forms`` (word, form) ends. Each round doubles the steps taken."""
    steps = forms.select("word", F.col("form").alias("root"))
    while True:
        ahead = steps.select(F.col("word").alias("root"), F.col("root").alias("_next"))
        further = saved(steps.join(ahead, "root", "left").select("word", F.coalesce("_next", "root").alias("root"),
                                                                 F.col("_next").isNotNull().alias("moved")), "roots")
        steps = further.select("word", "root")
        if further.where("moved").isEmpty():
            return steps


def spelling_variants(docs: DataFrame, least_length: int = LEAST_LENGTH, least_count: int = LEAST_COUNT,
                      times: int = TIMES_AS_FREQUENT) -> DataFrame:
    """Every frequent word of ``docs`` with the word it is a variant of.

    Words have at least ``least_length`` letters and occur ``least_count``
    times in all ``text``. ``form`` is the most frequent near word, if that is
    ``times`` as frequent, else null; ``root`` is where following forms ends,
    the word itself if it has none. Also ``n``, ``n_near`` and ``form_n``.
    Null and empty texts hold no words, repeated rows count each time, other
    columns are ignored, and an empty table gives an empty result.
    """
    words = saved(count_words(docs).where((F.length("word") >= least_length) & (F.col("n") >= least_count)), "vocabulary")
    near = words.join(near_words(words), "word", "left")
    variant = F.col("form_n") >= times * F.col("n")
    formed = saved(near.select("word", F.when(variant, F.col("form")).alias("form"), "n",
                               F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(variant, F.col("form_n")).alias("form_n")),
                   "forms")
    roots = _roots(formed.where("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")

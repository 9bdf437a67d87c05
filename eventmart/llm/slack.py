"""Packing documents into sequences with minimum slack, cutting documents only where nothing else fits.

Sequences are filled one after another. Each takes the largest document left
and, beside it, the set of remaining lengths whose sum comes closest to the
capacity. A bitset holds every sum that the lengths seen so far can reach, so
adding a length is one shift, and walking back through the bitsets tells how
many documents of each length make up the best sum.

Every task packs the documents of its own partition, in buffers of bounded
size, so nothing is shuffled or gathered. What a buffer leaves over goes into
the next one. Where no sum reaches the capacity, one more document is cut to
close the gap. The last tokens of a partition fill sequences whose sizes are
powers of two, which need no padding either.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right, insort
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from eventmart.llm.tokens import word_tokenizer

CAPACITY = 2048
END_ID = 1
#: Tokens that a task gathers before it fills sequences, and the share it keeps back for the next buffer.
BUFFER_TOKENS, KEPT_SHARE = 4_000_000, 4
#: Sequence ids are the partition's number times this, plus a count inside the partition.
PARTITION_SEQUENCES = 1 << 40

_COLUMNS = {"doc_id": pa.int64(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(),
            "doc_tokens": pa.int64(), "sequence_id": pa.int64(), "offset": pa.int64()}


class Part(NamedTuple):
    """Tokens of one document from ``start`` on, not yet placed."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: bytes

    @property
    def size(self) -> int:
        return len(self.ids) // 4

    def between(self, first: int, last: int) -> Part:
        """Tokens ``first`` to ``last`` (excluded) of this part."""
        return self._replace(start=self.start + first, ids=self.ids[4 * first:4 * last])


def closest_sum(sizes: list[int], count, room: int) -> dict[int, int]:
    """How many of each of ``sizes`` (ascending) add up closest to ``room`` without exceeding it.

    ``count(size)`` tells how many there are. Larger sizes are offered first,
    and the search ends as soon as ``room`` itself can be reached.
    """
    reach, steps = 1, []
    mask = (1 << room + 1) - 1
    for size in reversed(sizes[:bisect_right(sizes, room)]):
        left, chunk = min(count(size), room // size), 1
        while left and not reach >> room:
            chunk = min(chunk, left)  # 1, 2, 4, ... and the rest: every number of documents is a sum of chunks
            steps.append((reach, size, chunk))
            reach |= reach << chunk * size & mask
            left, chunk = left - chunk, 2 * chunk
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for before, size, chunk in reversed(steps):
        if not before >> total & 1:
            chosen[size] = chosen.get(size, 0) + chunk
            total -= chunk * size
    return chosen


class Packer:
    """Fills sequences from the documents added so far; holds those of one buffer."""

    def __init__(self, capacity: int):
        self.capacity, self.tokens = capacity, 0
        self._parts: dict[int, list[Part]] = {}
        self._sizes: list[int] = []

    def add(self, part: Part) -> Iterator[list[Part]]:
        """Keep ``part`` for later sequences; tokens beyond the capacity fill sequences of their own at once."""
        whole = part.size - part.size % self.capacity
        for at in range(0, whole, self.capacity):
            yield [part.between(at, at + self.capacity)]
        if size := part.size - whole:
            part = part.between(whole, part.size)
            if size not in self._parts:
                self._parts[size] = []
                insort(self._sizes, size)
            self._parts[size].append(part)
            self.tokens += size

    def _take(self, size: int) -> Part:
        same = self._parts[size]
        part = same.pop()
        if not same:
            del self._parts[size], self._sizes[bisect_right(self._sizes, size) - 1]
        self.tokens -= size
        return part

    def fill(self, keep: int) -> Iterator[list[Part]]:
        """Full sequences until at most ``keep`` tokens, or too few for another, remain."""
        while self.tokens > keep and self.tokens >= self.capacity:
            chosen = [self._take(self._sizes[-1])]
            room = self.capacity - chosen[0].size
            for size, n in closest_sum(self._sizes, lambda s: len(self._parts[s]), room).items():
                chosen += [self._take(size) for _ in range(n)]
                room -= n * size
            if room:  # every document left is longer than the gap
                part = self._take(self._sizes[-1])
                chosen.append(part.between(0, room))
                yield from self.add(part.between(room, part.size))
            yield chosen

    def rest(self) -> Iterator[list[Part]]:
        """What remains below the capacity, in sequences whose sizes are powers of two."""
        parts = [self._take(self._sizes[-1]) for _ in range(sum(map(len, self._parts.values())))]
        total = sum(part.size for part in parts)
        while total:
            room, chosen = 1 << total.bit_length() - 1, []
            total -= room
            while room:
                part = parts.pop()
                taken = min(room, part.size)
                chosen.append(part.between(0, taken))
                room -= taken
                if taken < part.size:
                    parts.append(part.between(taken, part.size))
            yield chosen


def pack_with_least_slack(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                          keep_ids: bool = False) -> DataFrame:
    """Pieces of all documents of ``docs`` (doc_id, text) with their places in sequences of at most ``capacity`` tokens.

    One row for each piece: ``doc_id``, ``start`` (the document's tokens
    before it), ``length``, ``ids_crc32``, ``doc_tokens`` (of the whole
    document), ``sequence_id`` and ``offset``, and its ``ids`` if wanted. A
    document is its text's ids and then ``end_id``; null and empty texts are
    ``end_id`` alone. Every sequence is full, except for at most one of each
    power of two below ``capacity`` in each partition. Repeated rows and null ids are
    packed like all others, other columns are ignored, and an empty table
    gives an empty result. ``tokenizer`` is the path of a tokenizer file on
    every machine. The result depends on how ``docs`` is partitioned, so
    store it before using it twice.
    """
    types = _COLUMNS | ({"ids": pa.list_(pa.int32())} if keep_ids else {})
    end = np.array([end_id], "<u4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, packer = word_tokenizer(tokenizer), Packer(capacity)
        number = TaskContext.get().partitionId() * PARTITION_SEQUENCES
        rows: list[tuple] = []

        def place(sequences: Iterator[list[Part]]) -> None:
            nonlocal number
            for sequence in sequences:
                offset = 0
                for part in sequence:
                    ids = [np.frombuffer(part.ids, "<i4")] * keep_ids
                    rows.append((part.doc_id, part.start, part.size, zlib.crc32(part.ids), part.doc_tokens, number, offset, *ids))
                    offset += part.size
                number += 1

        def placed() -> Iterator[pa.RecordBatch]:
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types.values(), strict=True)],
                                                 names=list(types))
                rows.clear()

        for batch in batches:
            for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text"), strict=True):
                ids = words.ids(text.as_py() or "") + end
                place(packer.add(Part(doc, len(ids) // 4, 0, ids)))
                if packer.tokens > BUFFER_TOKENS:
                    place(packer.fill(BUFFER_TOKENS // KEPT_SHARE))
                    yield from placed()
            yield from placed()
        place(packer.fill(0))
        place(packer.rest())
        yield from placed()

    schema = ", ".join(f"{name} long" for name in _COLUMNS) + ", ids array<int>" * keep_ids
    return docs.select("doc_id", "text").mapInArrow(run, schema)

"""Packing documents into training sequences of fixed capacity.

How documents fit together depends on their lengths alone, and there are at
most as many lengths as the capacity. So Spark counts the documents of each
length, one bounded plan is made from those counts, and each document finds
its place from its length and its number among the documents of that length.

The plan starts as best-fit decreasing. Where that needs more sequences than
the least possible number, bin completion searches for a better one over all
documents: a branch and bound that gives the longest document left each
filling that no other one dominates.

Where the order of the documents matters, such a plan is made for each
stretch of consecutive documents, and its sequences keep the stretch's place.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventmart.llm.common import broadcast_value, map_batches, saved
from eventmart.llm.numbering import numbered
from eventmart.llm.tokens import word_tokenizer

CAPACITY = 4096
END_ID = 1
#: Steps after which the search takes the best plan found; a filling costs one for each length that is left.
SEARCH_STEPS = 5_000_000
#: Consecutive documents that are packed together when their order is kept.
STRETCH_DOCUMENTS = 4096

#: Length and number of the documents that one sequence takes, the longest first.
Filling = tuple[tuple[int, int], ...]
#: Fillings and how many sequences use each.
Plan = list[tuple[Filling, int]]


def least_sequences(counts: np.ndarray, capacity: int) -> int:
    """No plan needs fewer sequences than this.

    Documents over half the capacity need one each. Whatever the shorter ones
    cannot put beside them needs further sequences. Leaving out the shortest
    documents can raise the bound, since a long document then keeps room that
    nothing fills; every such limit is tried.
    """
    half, tokens = capacity // 2, counts * np.arange(capacity + 1)
    number, total = np.cumsum(counts), np.cumsum(tokens)
    shortest = np.arange(half + 1)
    longest = capacity - shortest
    room = (number[longest] - number[half]) * capacity - (total[longest] - total[half])
    rest = total[half] - total[shortest] + tokens[shortest]
    return int(number[-1] - number[half] + max(0, np.max(-((room - rest) // capacity))))


def best_fit(counts: np.ndarray, capacity: int) -> Plan:
    """Best-fit decreasing: each document, the longest first, goes where least room remains."""
    groups: dict[int, Plan] = {}
    rooms: list[int] = []

    def put(room: int, filling: Filling, times: int) -> None:
        if room not in groups:
            groups[room] = []
            insort(rooms, room)
        groups[room].append((filling, times))

    for size in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[size])
        while left:
            at = bisect_left(rooms, size)
            room, filling, times = capacity, (), left
            if at < len(rooms):
                room = rooms[at]
                filling, times = groups[room].pop()
                if not groups[room]:
                    del groups[room], rooms[at]
            # A sequence that takes one document has least room for the next of the same length, too.
            each = min(room // size, left)
            same = min(times, left // each)
            if filling and times > same:
                put(room, filling, times - same)
            put(room - each * size, (*filling, (size, each)), same)
            left -= each * same
    return [group for room in rooms for group in groups[room]]


def _fillings(counts: np.ndarray, capacity: int) -> Iterator[Filling]:
    """Every filling with the longest document there is; least waste first, then the longest documents."""
    largest = int(np.flatnonzero(counts)[-1])
    sizes = [*np.flatnonzero(counts[:min(largest, capacity - largest + 1)]).tolist(), largest]
    number = counts[sizes].tolist()
    reach, mask = [1], (2 << capacity) - 1  # bit n of reach[i]: the first i lengths can add up to n
    for size, there in zip(sizes, number, strict=True):
        sums, left, chunk = reach[-1], min(there, capacity // size), 1
        while left:  # 1, 2, 4, ... and the rest: every number of documents is a sum of chunks
            chunk = min(chunk, left)
            sums |= sums << chunk * size & mask
            left, chunk = left - chunk, 2 * chunk
        reach.append(sums)

    def with_length(i: int, total: int) -> Iterator[Filling]:
        for n in range(min(number[i], total // sizes[i]), 0, -1):
            rest = total - n * sizes[i]
            if reach[i] >> rest & 1:
                for others in adding_up(i, rest):
                    yield (sizes[i], n), *others

    def adding_up(i: int, total: int) -> Iterator[Filling]:
        if not total:
            yield ()
            return
        i = bisect_right(sizes, total, hi=i)
        while reach[i] >> total & 1:
            i -= 1
            yield from with_length(i, total)

    for total in range(capacity, largest - 1, -1):
        if reach[-1] >> total & 1:
            yield from with_length(len(sizes) - 1, total)


def _dominated(filling: Filling, counts: np.ndarray, capacity: int) -> bool:
    """Whether a document left out could take the place of shorter ones, or of several that are as long together.

    Those documents fit wherever the one left out would go, so no plan with
    this filling is better than one with the exchange.
    """
    waste = capacity - sum(size * n for size, n in filling)
    one = several = 0
    for size, n in filling:
        for _ in range(n):
            several |= (one | several) << size
            one |= 1 << size
    longer, width = (one | several | 1) << 1, 1  # sums exceeded by 1 to ``waste`` tokens
    while width < waste:
        step = min(width, waste - width)
        longer, width = longer | longer << step, width + step
    left = int.from_bytes(np.packbits(counts > 0, bitorder="little").tobytes(), "little")
    for size, n in filling:
        left ^= int(counts[size] == n) << size
    return bool(left & (several | longer if waste else several))


def plan_sequences(counts: np.ndarray, capacity: int) -> Plan:
    """Fillings for ``counts[length]`` documents of every length, in as few sequences as the search finds.

    The best-fit plan is taken if it needs no more than the least number of
    sequences. Otherwise bin completion looks for a better one: a branch gives
    the longest document left an undominated filling, as often as the counts
    allow, and ends when the least number for the rest cannot beat the best
    plan. The filling that wastes least comes first. Each pass allows more
    departures from that, anywhere in the plan: the next filling, or half as
    many sequences with it. The search ends with a plan of the least number,
    when no branch is left, or after ``SEARCH_STEPS``.
    """
    best, least = best_fit(counts, capacity), least_sequences(counts, capacity)
    fewest = sum(times for _, times in best)
    counts, steps, departures, more = counts.copy(), SEARCH_STEPS, 0, True

    def branches(allowed: int) -> Iterator[tuple[Filling, int, int]]:
        nonlocal steps, more
        found: list[Filling] = []
        for filling in _fillings(counts, capacity):
            steps -= int(np.count_nonzero(counts))
            if found and (len(found) > allowed or steps < 0):
                more = True
                break
            if not found or not _dominated(filling, counts, capacity):  # the first one never is
                found.append(filling)
        for i, filling in enumerate(found):
            times = min(int(counts[size]) // n for size, n in filling)
            for halved in range(allowed - i + 1):
                if times >> halved:
                    yield filling, times >> halved, allowed - i - halved
            more = more or times >> allowed - i + 1 > 0

    def use(filling: Filling, times: int) -> None:
        for size, n in filling:
            counts[size] -= n * times

    while more and fewest > least and steps > 0:
        more, plan, used, levels = False, [], 0, [branches(departures)]
        while levels and fewest > least and (steps > 0 or not departures):  # the first pass always ends
            branch = next(levels[-1], None)
            if branch:
                filling, times, allowed = branch
                use(filling, times)
                plan.append((filling, times))
                used += times
                if used + least_sequences(counts, capacity) < fewest:
                    if counts.any():
                        levels.append(branches(allowed))
                        continue
                    best, fewest = plan.copy(), used
            else:
                levels.pop()
            if plan:
                filling, times = plan.pop()
                use(filling, -times)
                used -= times
        for filling, times in plan:
            use(filling, -times)
        departures = max(1, 2 * departures)
    return best


def pack_exactly(sizes: list[int], capacity: int) -> list[Filling]:
    """The filling of every sequence for documents of these lengths."""
    plan = plan_sequences(np.bincount(sizes, minlength=capacity + 1), capacity)
    return [filling for filling, times in plan for _ in range(times)]


def _slots(counts: np.ndarray, capacity: int) -> np.ndarray:
    """Rows (length, first number, documents in each sequence, first sequence, offset), sorted by length and number."""
    taken, sequence, rows = np.zeros_like(counts), 0, []
    for filling, times in plan_sequences(counts, capacity):
        offset = 0
        for size, n in filling:
            rows.append((size, int(taken[size]), n, sequence, offset))
            taken[size] += n * times
            offset += n * size
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _places(slots: np.ndarray, size: np.ndarray, number: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sequence and offset of the pieces with these lengths and numbers among their length."""
    # Lengths are below 2^23 and numbers below 2^40, so the pair sorts as one integer.
    at = np.searchsorted((slots[:, 0] << 40) + slots[:, 1], (size << 40) + number, side="right") - 1
    _, first, each, sequence, offset = slots[at].T
    return sequence + (number - first) // each, offset + (number - first) % each * size


def tokenized_pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID,
                     keep_ids: bool = False, position: str | None = None) -> DataFrame:
    """Token pieces of every document: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``, and ``ids`` if wanted.

    A document is its text's ids and then ``end_id``; null and empty texts
    are ``end_id`` alone. Documents over ``capacity`` are cut into pieces of
    that length, of which the last may be shorter. ``tokenizer`` is the path
    of a tokenizer file on every machine. Each piece also gets its document's
    value of the long column ``position``, if one is named. Other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()
    names = ["doc_id", "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids, *[position] * bool(position)]
    types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), *[pa.list_(pa.int32())] * keep_ids,
             *[pa.int64()] * bool(position)]

    def cut(batch: pa.RecordBatch) -> pa.RecordBatch:
        words, rows = word_tokenizer(tokenizer), []
        others = zip(*(batch.column(c).to_pylist() for c in ("doc_id", position or "doc_id")), strict=True)
        for (doc, place), text in zip(others, batch.column("text"), strict=True):
            raw = words.ids(text.as_py() or "") + end
            for piece, at in enumerate(range(0, len(raw), 4 * capacity)):
                part = raw[at:at + 4 * capacity]
                ids = [np.frombuffer(part, "<i4")] * keep_ids
                rows.append((doc, piece, at // 4, len(part) // 4, zlib.crc32(part), *ids, *[place] * bool(position)))
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                          names=names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    schema += f", {position} long" if position else ""
    return map_batches(docs.select("doc_id", "text", *[position] * bool(position)), cut, schema)


def pack(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """All columns of ``pieces`` (doc_id, piece, length, ...) with ``sequence_id`` and ``offset``.

    Every piece gets its own place; the pieces of a sequence follow each
    other from offset 0 without gaps and hold at most ``capacity`` tokens.
    ``length`` lies between 1 and ``capacity``. Repeated rows get places of
    their own. ``pieces`` is read twice, so pass a stored table. An empty
    table gives an empty result.
    """
    counts = np.zeros(capacity + 1, np.int64)
    for row in pieces.groupBy("length").count().collect():  # one row for each length, so at most ``capacity``
        counts[row["length"]] = row["count"]
    slots = _slots(counts, capacity)
    shared = broadcast_value(pieces.sparkSession, slots)
    ranked = numbered(pieces.drop("sequence_id", "offset"), "length", ["doc_id", "piece"], "_number")

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        size, number = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64) for c in ("length", "_number"))
        new = [pa.array(c) for c in _places(shared.value, size, number)]
        kept = [n for n in batch.schema.names if n != "_number"]
        return pa.RecordBatch.from_arrays([*(batch.column(n) for n in kept), *new], names=[*kept, "sequence_id", "offset"])

    schema = ranked.drop("_number").selectExpr("*", "0L sequence_id", "0L offset").schema
    return map_batches(ranked, place, schema)


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY, keep_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` once, store the pieces, and give each its place in a sequence."""
    return pack(saved(tokenized_pieces(docs, tokenizer, capacity, keep_ids=keep_ids), "pieces"), capacity)


def pack_in_order(pieces: DataFrame, position: str, capacity: int = CAPACITY,
                  stretch: int = STRETCH_DOCUMENTS) -> DataFrame:
    """Like ``pack``, but the sequences follow the order of ``position``, which the result leaves out.

    ``position`` numbers the documents from 0. Each ``stretch`` of consecutive
    ones fills sequences of its own, numbered by the first document in them,
    so a stretch may end with one sequence that is not full.
    """
    kept = [c for c in pieces.columns if c not in (position, "sequence_id", "offset")]

    def place(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(position, "ascending"), ("piece", "ascending")])
        size = rows["length"].to_numpy().astype(np.int64)
        counts = np.bincount(size, minlength=capacity + 1)
        by_size = np.argsort(size, kind="stable")
        number = np.empty_like(size)
        number[by_size] = np.arange(len(size)) - (np.cumsum(counts) - counts)[size[by_size]]
        sequence, offset = _places(_slots(counts, capacity), size, number)
        _, first, sequence = np.unique(sequence, return_index=True, return_inverse=True)
        sequence = np.argsort(np.argsort(first))[sequence]
        return rows.select(["_stretch", *kept]).append_column("_sequence", pa.array(sequence)).append_column(
            "offset", pa.array(offset))

    stretched = pieces.select(F.floor(F.col(position) / stretch).alias("_stretch"), position, *kept)
    schema = stretched.select("_stretch", *kept).selectExpr("*", "0L _sequence", "0L offset").schema
    placed = saved(stretched.groupBy("_stretch").applyInArrow(place, schema), "stretches")
    before = Window.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_stretch").agg((F.max("_sequence") + 1).alias("_sequences")).select(
        "_stretch", F.coalesce(F.sum("_sequences").over(before), F.lit(0)).alias("_start"))
    return placed.join(F.broadcast(starts), "_stretch").select(
        *kept, (F.col("_start") + F.col("_sequence")).alias("sequence_id"), "offset")


def sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence of a packed table with ``ids``: ``sequence_id`` and all its ``ids`` in place."""
    pieces = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(pieces["ids"]).alias("ids"))

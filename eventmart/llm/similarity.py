"""Groups of near-duplicate texts: a size-aware Jaccard join on word shingles.

Two texts are linked when the Jaccard similarity of their shingle sets is at
least 0.8. Equal sets are merged first. Then candidates come in two ways:

* Small sets enumerate subsets of the size that a linked partner must share.
  Two sets that meet on such a subset are linked, with nothing to verify.
* Large sets scan inverted lists. Shingles are ordered from rare to common,
  and linked sets must share one of the first ones, a fifth of each set.

The boundary is the size at which enumeration starts to cost more than lists.

Only the groups are wanted, so a list first proposes one hub for its sets,
the one with the fewest rare shingles of its own, and the links that hold
form groups. A second pass over the lists proposes the pairs of different
groups that can still be linked: sizes, positions in the list and, as
Jaccard distance is a metric, the distances to the shared hub rule out most
others, and bitmaps of the sets most of the rest. So copies by the thousand never become all pairs, and no link
between different groups is missed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventmart.llm.common import broadcast_value, map_batches, saved
from eventmart.llm.components import connected_components
from eventmart.llm.shingles import shingle_set

#: Frequencies are counted in this many buckets; more of them tell common shingles apart in larger tables.
#: The order of the shingles decides the speed only: any order finds every link.
FREQUENCY_BITS = 18
#: Sizes for which enumeration is considered at all.
SMALL_LIMIT = 16
#: Members that are verified against one copy of the text they share as partner.
MEMBERS_TOGETHER = 64
#: Bits of the filter that keeps texts without candidates out of the shuffle: 4 MB for tables of any size.
#: A fuller filter lets more texts pass than needed, never fewer.
FILTER_BITS = 1 << 25
#: Linked sets are at most this far apart; the last digits leave room for rounding.
FARTHEST = 0.2 + 1e-9


def needed_overlap(a, b):
    """Least intersection of linked sets of sizes ``a`` and ``b``: 100 * common >= 80 * union."""
    return -(-4 * (a + b) // 9)


def listed(n: int) -> int:
    """How many of its rarest shingles a set of size ``n`` enters into lists."""
    return n // 5 + 1


def _partners(n: int) -> range:
    """Sizes that a set of size ``n`` can be linked with."""
    return range(-(-4 * n // 5), 5 * n // 4 + 1)


def subset_boundary(sizes: dict[int, int]) -> int:
    """Largest size that enumerates subsets, given how many sets have each size.

    Costs are counted in keys and shingles: enumeration makes a key for each
    subset; lists make one for each entry and read both sets of a candidate.
    """
    best = total = boundary = 0
    for n in range(1, SMALL_LIMIT + 1):
        subsets = sum(comb(n, needed_overlap(n, m)) for m in _partners(n))
        total += sizes.get(n, 0) * (subsets - listed(n) - 2 * n)
        if total <= best:
            best, boundary = total, n
    return boundary


def _frequencies(docs: DataFrame) -> np.ndarray:
    """Texts that hold a shingle of each bucket, over all of ``docs``."""
    buckets, shift = 1 << FREQUENCY_BITS, np.uint64(64 - FREQUENCY_BITS)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(buckets, np.int64)
        for batch in batches:
            found = [shingle_set(t.as_py()) >> shift for t in batch.column(0)]
            if found:
                seen += np.bincount(np.concatenate(found).astype(np.intp), minlength=buckets)
        there = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(there, pa.int32()), pa.array(seen[there])], names=["bucket", "n"])

    counted = docs.select("text").mapInArrow(count, "bucket int, n long").groupBy("bucket").agg(F.sum("n").alias("n"))
    total = np.zeros(buckets, np.int64)
    found = counted.toArrow()  # one row for each bucket at most
    total[found.column("bucket").to_numpy()] = found.column("n").to_numpy()
    return total


def _sets(docs: DataFrame) -> DataFrame:
    """Each text's set size, 128-bit key of the set, and its rarest shingles; all of them for a small set."""
    frequencies = broadcast_value(docs.sparkSession, _frequencies(docs))
    shift = np.uint64(64 - FREQUENCY_BITS)

    def describe(batch: pa.RecordBatch) -> pa.RecordBatch:
        sizes, keys, rarest = [], [], []
        for text in batch.column("text"):
            found = shingle_set(text.as_py())
            order = np.argsort(frequencies.value[(found >> shift).astype(np.intp)], kind="stable")
            sizes.append(len(found))
            keys.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest() if len(found) else None)
            kept = len(found) if len(found) <= SMALL_LIMIT else listed(len(found))
            rarest.append(found[order[:kept]].view(np.int64))
        return pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(keys, pa.binary()),
             pa.array(rarest, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "set_key", "rarest"])

    return map_batches(docs, describe, "doc_id long, n_shingles long, set_key binary, rarest array<long>")


def _subset_links(sets: DataFrame, boundary: int) -> DataFrame:
    """Links between sets of at most ``boundary`` shingles, by the subsets they share."""
    def enumerate_subsets(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for node, rarest in zip(batch.column("node").to_pylist(), batch.column("rarest"), strict=True):
            found = np.sort(rarest.values.to_numpy())
            n = len(found)
            for m in _partners(n):
                if m <= boundary:
                    low, high = min(n, m), max(n, m)
                    for subset in combinations(found.tolist(), needed_overlap(n, m)):
                        key = hashlib.blake2b(repr((low, high, subset)).encode(), digest_size=16).digest()
                        rows.append((key, low, n, node))
        columns = zip(*rows, strict=True) if rows else [[]] * 4
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(
            columns, (pa.binary(), pa.int32(), pa.int32(), pa.int64()), strict=True)], names=["key", "low", "n", "node"])

    small = sets.where(F.col("n") <= boundary).select("node", "rarest")
    keys = map_batches(small, enumerate_subsets, "key binary, low int, n int, node long")
    # Whoever shares the subset with a set of the smaller size is linked with it.
    first = keys.where("n = low").groupBy("key").agg(F.min("node").alias("b"))
    return keys.join(first, "key").where("node <> b").select(F.col("node").alias("a"), "b")


def _runs(columns: list[np.ndarray]) -> np.ndarray:
    """Where a new list begins, in rows sorted by the first column."""
    return np.concatenate([[True], columns[0][1:] != columns[0][:-1]])


def _propose_hub(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows (key, position, n, node) in that order: the rows of lists with company, each with its hub.

    The hub is the first row of the list, or the row itself where the sizes
    rule a link out.
    """
    names = ["key", "position", "n", "node"]
    carried = [np.empty(0, np.int64)] * 4
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.concatenate([c, batch.column(n).to_numpy()]) for c, n in zip(carried, names, strict=True)]
        old = len(carried[0])
        starts = np.flatnonzero(_runs(columns))
        lengths = np.diff([*starts, len(columns[0])])
        first = np.repeat(starts, lengths)
        key, position, size, node = columns
        fits = 5 * np.minimum(size, size[first]) >= 4 * np.maximum(size, size[first])
        company = np.repeat(lengths > 1, lengths)
        company[starts[-1]:] = True  # the next batch may go on with this list
        company[:old] = False
        yield pa.RecordBatch.from_arrays([pa.array(c[company]) for c in (*columns, np.where(fits, node[first], node))],
                                         names=[*names, "hub"])
        carried = [c[starts[-1]:starts[-1] + 1] for c in columns]


def _propose_rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For rows sorted by list and size: the pairs of different components that may be linked.

    Left out are pairs whose sizes differ too much, those for which the
    shingles from this one on cannot reach the overlap, and those too far
    apart by their distances to the same hub. A linked pair is always found
    at the first shingle that both sets list.
    """
    names = ["key", "n", "node", "position", "component", "hub", "distance"]
    carried = [np.empty(0, np.int64)] * 6 + [np.empty(0)]
    for batch in batches:
        if not batch.num_rows:
            continue
        columns = [np.concatenate([c, batch.column(n).to_numpy()]) for c, n in zip(carried, names, strict=True)]
        old = len(carried[0])
        key, size, node, position, component, hub, distance = columns
        starts = np.flatnonzero(_runs(columns))
        mixed = np.minimum.reduceat(component, starts) != np.maximum.reduceat(component, starts)
        at, found, step = np.flatnonzero(np.repeat(mixed, np.diff([*starts, len(key)]))), [], 1
        while True:
            at = at[at + step < len(key)]
            other = at + step
            at = at[(key[at] == key[other]) & (5 * size[at] >= 4 * size[other])]
            if not len(at):
                break
            other = at + step
            reach = np.minimum(size[at] - position[at], size[other] - position[other])
            apart = np.where(hub[at] == hub[other], np.abs(distance[at] - distance[other]), 0)
            good = ((component[at] != component[other]) & (other >= old) & (apart <= FARTHEST)
                    & (reach >= needed_overlap(size[at], size[other])))
            found.append(np.stack([node[other[good]], node[at[good]]]))
            step += 1
        if found:
            a, b = np.unique(np.concatenate(found, axis=1), axis=1)
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])
        keep = (key == key[-1]) & (5 * size >= 4 * size[-1])
        carried = [c[keep] for c in columns]


def set_bits(found: np.ndarray) -> np.ndarray:
    """A packed bitmap of a set: two to four bits for each shingle, in a power of two."""
    width = max(64, 1 << (2 * len(found) - 1).bit_length()) if len(found) else 64
    bits = np.zeros(width, bool)
    bits[(found & np.uint64(width - 1)).astype(np.intp)] = True
    return np.packbits(bits)


def may_link(size_a: int, a: np.ndarray, size_b: int, b: np.ndarray) -> bool:
    """Whether sets of these sizes and bitmaps can be linked: each bit that one alone has is a shingle not shared."""
    while len(a) != len(b):  # a wider bitmap folds to the narrower one
        if len(a) > len(b):
            a = a[:len(a) // 2] | a[len(a) // 2:]
        else:
            b = b[:len(b) // 2] | b[len(b) // 2:]
    shared = min(size_a - int(np.bitwise_count(a & ~b).sum()), size_b - int(np.bitwise_count(b & ~a).sum()))
    return shared >= needed_overlap(size_a, size_b)


def _describe_bits(batch: pa.RecordBatch) -> pa.RecordBatch:
    found = [shingle_set(text.as_py()) for text in batch.column("text")]
    return pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(f) for f in found], pa.int64()), pa.array(
        [set_bits(f).tobytes() for f in found], pa.binary())], names=["doc_id", "size", "bits"])


def _test_bits(batch: pa.RecordBatch) -> pa.RecordBatch:
    rows = zip(*(batch.column(c).to_pylist() for c in ("size_a", "bits_a", "size_b", "bits_b")), strict=True)
    good = [may_link(n, np.frombuffer(a, np.uint8), m, np.frombuffer(b, np.uint8)) for n, a, m, b in rows]
    return batch.select(["a", "b"]).filter(pa.array(good, pa.bool_()))


def _possible(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b) that their sets' bitmaps do not rule out; bitmaps move instead of texts."""
    pairs = saved(pairs.distinct(), "candidates")
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id"))
    bits = saved(map_batches(_maybe_among(docs, ids), _describe_bits, "doc_id long, size long, bits binary"), "bits")
    both = pairs.join(bits.toDF("a", "size_a", "bits_a"), "a").join(bits.toDF("b", "size_b", "bits_b"), "b")
    return map_batches(both, _test_bits, "a long, b long")


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For texts sorted so that each hub precedes its members: every pair's distance and whether it is linked."""
    group, hubs = None, []
    for batch in batches:
        pairs = []
        rows = zip(*(batch.column(c).to_pylist() for c in ("b", "part", "a")), batch.column("text"), strict=True)
        for b, part, a, text in rows:
            found = shingle_set(text.as_py())
            if group != (b, part):
                group, hubs = (b, part), []
            if a is None:
                hubs.append(found)
                continue
            for hub in hubs:
                common = len(np.intersect1d(found, hub, assume_unique=True))
                union = len(found) + len(hub) - common
                pairs.append((a, b, 1 - common / union, 100 * common >= 80 * union))
        yield pa.RecordBatch.from_arrays(
            [pa.array([p[i] for p in pairs], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.float64(), pa.bool_()))],
            names=["a", "b", "distance", "linked"])


def _maybe_among(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is among ``ids``, and some others that share a bit with one."""
    bit = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    place = F.bitmap_bit_position(bit)
    bits = (ids.select(F.bitmap_bucket_number(bit).alias("bucket"), place.alias("place")).repartition("bucket")
            .groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")))
    byte = F.conv(F.hex(F.substring("bits", F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    there = F.getbit(byte, (place % 8).cast("int")) == 1
    return docs.join(F.broadcast(bits), (F.bitmap_bucket_number(bit) == F.col("bucket")) & there, "left_semi")


def _measured(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """The rows of ``pairs`` (a, b) with the distance of their whole texts and whether they are linked.

    The members of ``b`` are dealt out in parts, each with its own copy of
    the hub's text, so a hub of very many members burdens no task.
    """
    pairs = saved(pairs.distinct(), "pairs")
    parts = pairs.groupBy("b").agg(F.ceil(F.count("*") / MEMBERS_TOGETHER).alias("parts"))
    dealt = pairs.join(parts, "b").select("a", "b", F.pmod(F.xxhash64("a"), "parts").alias("part"))
    wanted = dealt.select(F.col("a").alias("doc_id"), "a", "b", "part").union(
        dealt.select(F.col("b").alias("doc_id"), F.lit(None).cast("long"), "b", "part").distinct())
    texts = _maybe_among(docs, wanted.select("doc_id")).join(wanted, "doc_id").select("a", "b", "part", "text")
    return saved(texts.repartition("b", "part").sortWithinPartitions("b", "part", "a")
                 .mapInArrow(_measure, "a long, b long, distance double, linked boolean"), "distances")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row for each row of ``docs``: ``doc_id``, ``n_shingles`` and ``component_id``.

    ``component_id`` is the smallest id that links lead to, the row's own
    included. Null texts and texts without words have no shingles and no
    links. Rows that share an id count as one document; a row without id has
    no links and a null component. Other columns are ignored; an empty table
    gives an empty result.
    """
    docs = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    described = saved(_sets(docs), "sets")
    usable = described.where("set_key IS NOT NULL AND doc_id IS NOT NULL")
    # Equal sets have equal sizes; as part of the key, the size lets filters on it act before the shuffle.
    sets = usable.groupBy("set_key", F.col("n_shingles").alias("n")).agg(
        F.min("doc_id").alias("node"), F.first("rarest").alias("rarest"))
    sizes = {r["n_shingles"]: r["count"] for r in
             usable.where(F.col("n_shingles") <= SMALL_LIMIT).groupBy("n_shingles").count().collect()}
    boundary = subset_boundary(sizes)
    # Sets within reach of the boundary also enter lists, to meet larger partners there.
    rarest = F.slice("rarest", F.lit(1), F.floor(F.col("n") / 5).cast("int") + 1)
    entries = sets.where(F.col("n") > 4 * boundary // 5).select("n", "node", F.posexplode(rarest).alias("position", "key"))
    lists = saved(entries.select("key", F.col("position").cast("long").alias("position"), "n", "node")
                  .repartition("key").sortWithinPartitions("key", "position", "n", "node")
                  .mapInArrow(_propose_hub, "key long, position long, n long, node long, hub long"), "lists")
    proposed = _measured(lists.where("node <> hub").select(F.col("node").alias("a"), F.col("hub").alias("b")), docs)
    groups = connected_components(proposed.where("linked").select("a", "b").union(_subset_links(sets, boundary)))

    near = proposed.groupBy("a", "b").agg(F.min("distance").alias("distance")).toDF("node", "hub", "distance")
    placed = (lists.join(near, ["node", "hub"], "left").join(groups, "node", "left").select(
        "key", "n", "node", "position", F.coalesce("component", "node").alias("component"), "hub",
        F.coalesce("distance", F.lit(0.0)).alias("distance")))
    rest = (placed.repartition("key").sortWithinPartitions("key", "n", "node")
            .mapInArrow(_propose_rest, "a long, b long"))
    more = _measured(_possible(rest, docs), docs).where("linked").select("a", "b")
    groups = connected_components(groups.toDF("a", "b").union(more))

    members = usable.groupBy("set_key").agg(F.min("doc_id").alias("node")).join(groups, "node", "left").select(
        "set_key", F.coalesce("component", "node").alias("component_id"))
    return described.join(members, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id"))

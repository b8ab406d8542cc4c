"""Similarity join of documents on their word shingles, with its connected groups.

Two documents link when the Jaccard similarity of their sets of five-word shingles reaches a
threshold. The join is exact and never compares all pairs:

1. Documents with equal sets form a class; one document stands for it from here on.
2. Small sets are keyed by their subsets of the size that a partner must share: few keys,
   and sharing one is (nearly) a link. Large sets are keyed by the shingles that come first
   in one order common to all sets, rarest first: linked sets share several of those. The
   boundary between both is where the subsets cost more keys than scanning lists does.
3. Keys are dealt to buckets, sorted there, and equal keys make candidate links. A long
   list gives one star instead of its pairs. Linked sets share half of the keys that they
   must share in short lists or half in long ones, so only sets with that many keys in long
   lists stay in stars.
4. Connected candidates form families. A family's texts meet once, large families in
   blocks, and every pair in it is checked exactly by counting shared shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import connected_components, saved
from eventide.llm.words import distinct_shingles, mix

#: Counters of how often shingles occur, kept per hash bucket: a table of fixed size.
LEVEL_BITS = 19
#: A shingle is common if its bucket counts more than this share of all buckets.
RARE_SHARE = 0.9
#: Lists of up to so many sets give all their pairs; longer ones give a star.
SHORT_LIST = 24
#: Scanning the inverted list of one shingle costs as much as so many subset keys.
LIST_COST = 10
#: Postings that a bucket holds on average, and those that are compared at once.
POSTINGS_PER_BUCKET, COMPARED = 1_500_000, 200_000
#: In a family, shingles of up to so many sets are counted by pairs.
FEW_SETS = 32
#: Sets that one block of a family holds at most, and their shingles.
BLOCK_SETS, BLOCK_SHINGLES = 1024, 1_000_000


def least_overlap(m, n, percent: int):
    """Shingles that sets of sizes m and n share at least when they link."""
    return -(-percent * (m + n) // (100 + percent))


def partner_sizes(n: int, percent: int) -> range:
    return range(-(-percent * n // 100), 100 * n // percent + 1)


def subset_boundary(percent: int) -> int:
    """The largest set size for which subsets are cheaper than scanning lists."""
    n = 1
    while True:
        subsets = sum(comb(n, c) for m in partner_sizes(n, percent) if (c := least_overlap(m, n, percent)) <= n)
        if subsets > LIST_COST * (n - -(-percent * n // 100) + 1):
            return n - 1
        n += 1


def subset_keys(shingles: np.ndarray, percent: int) -> np.ndarray:
    """Keys that this small set shares with every small set it links to."""
    n, keys = len(shingles), []
    for m in partner_sizes(n, percent):
        size = least_overlap(m, n, percent)
        if size <= n:
            pair = min(m, n) << 32 | max(m, n)
            sums = [sum(map(int, part)) + pair & (1 << 64) - 1 for part in combinations(mix(shingles), size)]
            keys.append(mix(np.array(sums, np.uint64), salt=3))
    return np.unique(np.concatenate(keys)) | np.uint64(1)


def _set_key(shingles: np.ndarray, salt: int) -> int:
    return int(mix(shingles, salt).sum(dtype=np.uint64).view(np.int64))


def rarity_levels(counters: np.ndarray) -> np.ndarray:
    """Rank of each bucket's shingles, 0 for rare ones.

    Every bucket also counts many rare shingles. What it has beyond nearly all other buckets
    is due to common ones.
    """
    excess = counters - np.quantile(counters, RARE_SHARE)
    return (2 * np.log2(np.maximum(excess, 0) + 1)).astype(np.uint8)


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Size and 128-bit key of every set; the last row carries this task's shingle counters."""
    counters = np.zeros(1 << LEVEL_BITS, np.int32)
    for batch in batches:
        n = batch.num_rows
        out = np.zeros((3, n), np.int64)
        pending, held = [], 0
        for i, s in distinct_shingles(batch["text"]):
            out[:, i] = len(s), _set_key(s, 1), _set_key(s, 2)
            pending.append(s >> np.uint64(64 - LEVEL_BITS))
            held += len(s)
            if held > 1_000_000 or i == n - 1:
                counters += np.bincount(np.concatenate(pending).astype(np.int64), minlength=len(counters)).astype(np.int32)
                pending, held = [], 0
        yield pa.record_batch([batch["doc_id"], *map(pa.array, out), pa.nulls(n, pa.binary())],
                              names=["doc_id", "n", "key", "key2", "counters"])
    yield pa.record_batch([pa.nulls(1, pa.int64()), *[pa.array([0], pa.int64())] * 3,
                           pa.array([counters.tobytes()], pa.binary())],
                          names=["doc_id", "n", "key", "key2", "counters"])


def _postings(levels: np.ndarray, buckets: int, percent: int, boundary: int):
    """A function from texts to their candidate keys, dealt to ``buckets``."""

    def flush(keys, sets, needs):
        sizes = list(map(len, needs))
        keys, sets, needs = np.concatenate(keys), np.repeat(np.array(sets, np.int64), sizes), np.concatenate(needs)
        bucket = ((keys >> np.uint64(1)) % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        cut = np.searchsorted(bucket[order], np.arange(buckets + 1))
        full = np.flatnonzero(np.diff(cut))
        offsets = pa.array(np.concatenate([cut[full], cut[-1:]]).astype(np.int32))
        lists = [pa.ListArray.from_arrays(offsets, pa.array(x[order])) for x in (keys.view(np.int64), sets, needs)]
        return pa.record_batch([pa.array(full.astype(np.int32)), *lists], names=["bucket", "keys", "sets", "needs"])

    def run(batches):
        keys, sets, needs, seen, held = [], [], [], set(), 0
        for batch in batches:
            for _, s in distinct_shingles(batch["text"]):
                n = len(s)
                if not n or (key := _set_key(s, 1)) in seen:
                    continue
                seen.add(key)
                own, need = [], []
                if n <= boundary:
                    own.append(subset_keys(s, percent))
                    need.append(np.zeros(len(own[0]), np.int32))
                if 100 * n > percent * boundary:
                    extra = max(1, n // 10)
                    level = levels[(s >> np.uint64(64 - LEVEL_BITS)).astype(np.int64)].astype(np.uint64)
                    ranked = np.sort(level << np.uint64(57) | s >> np.uint64(7))
                    first = ranked[:n - -(-percent * n // 100) + extra] & ~np.uint64(1)
                    own.append(first)
                    need.append(np.full(len(first), extra, np.int32))
                keys += own
                needs.append(np.concatenate(need))
                sets.append(key)
                held += len(needs[-1])
                if held > 1_000_000:
                    yield flush(keys, sets, needs)
                    keys, sets, needs, seen, held = [], [], [], set(), 0
        if held:
            yield flush(keys, sets, needs)

    return run


def candidates(keys: np.ndarray, sets: np.ndarray, needs: np.ndarray) -> tuple[np.ndarray, ...]:
    """(a, b, shared keys, keys they must share, keys in long lists) from one bucket's postings.

    Short lists give their pairs. Long lists, and all lists of subset keys, give a star. Each
    set also comes with itself, with how many of its keys any other set has and how many of
    them are in long lists: a set that shares too few has no partner, whatever stars it is in.
    """
    order = np.lexsort((sets, keys))
    keys, sets, needs = keys[order], sets[order], needs[order]
    again = np.zeros(len(keys), bool)
    again[1:] = (keys[1:] == keys[:-1]) & (sets[1:] == sets[:-1])
    keys, sets, needs = keys[~again], sets[~again], needs[~again]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.empty(0, np.int64)
    sizes = np.diff(np.append(starts, len(keys)))
    size, start = np.repeat(sizes, sizes), np.repeat(starts, sizes)
    star = (size > SHORT_LIST) | (needs == 0)
    at = np.flatnonzero(star & (size > 1) & (start != np.arange(len(keys))))
    none = np.zeros(len(keys), np.int32)
    out = [(sets[start[at]], sets[at], none[at], np.minimum(needs[start[at]], needs[at]), none[at] + 1)]
    at = np.flatnonzero(size > 1)
    out.append((sets[at], sets[at], none[at] + 1, needs[at], star[at].astype(np.int32)))
    pairs = np.flatnonzero(~star & (size > 1))
    for step in range(1, SHORT_LIST):
        at = pairs[pairs + step < start[pairs] + size[pairs]]
        out.append((sets[at], sets[at + step], none[at] + 1, np.minimum(needs[at], needs[at + step]), none[at]))
    return _added_up(*map(np.concatenate, zip(*out)))


def _added_up(a: np.ndarray, b: np.ndarray, shared: np.ndarray, need: np.ndarray, common: np.ndarray) -> tuple[np.ndarray, ...]:
    """One row per pair."""
    if not len(a):
        return a, b, shared, need, common
    order = np.lexsort((b, a))
    a, b, shared, need, common = a[order], b[order], shared[order], need[order], common[order]
    first = np.flatnonzero(np.concatenate([[True], (a[1:] != a[:-1]) | (b[1:] != b[:-1])]))
    shared, common = (np.add.reduceat(x, first).astype(np.int32) for x in (shared, common))
    return a[first], b[first], shared, np.minimum.reduceat(need, first), common


def _scan_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidates of postings that arrive sorted by bucket, holding one bucket at a time."""

    def result(parts):
        keys, sets, needs = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        pa.default_memory_pool().release_unused()
        # Equal keys share a slice.
        slices = -(-len(keys) // COMPARED)
        slice_of = mix(keys.view(np.uint64), salt=4) % np.uint64(slices)
        found = [candidates(keys[slice_of == i], sets[slice_of == i], needs[slice_of == i]) for i in range(slices)]
        return pa.record_batch(list(_added_up(*map(np.concatenate, zip(*found)))), names=["a", "b", "shared", "need", "common"])

    bucket, parts = None, []
    for batch in batches:
        numbers = batch["bucket"].to_numpy()
        for i in range(batch.num_rows):
            if numbers[i] != bucket and parts:
                yield result(parts)
            bucket = numbers[i]
            parts.append(tuple(batch[c][i].values.to_numpy() for c in ("keys", "sets", "needs")))
    if parts:
        yield result(parts)


def linked_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set the first of those that it reaches by links, all pairs being checked."""
    n, sizes = len(sets), np.array(list(map(len, sets)))
    shingle, column = np.unique(np.concatenate(sets), return_inverse=True)
    uses = np.bincount(column, minlength=len(shingle))
    number = np.cumsum(uses > 1) - 1
    row = np.repeat(np.arange(n), sizes)
    kept = uses[column] > 1
    row, column = row[kept], number[column[kept]]
    order = np.argsort(column, kind="stable")
    row, column = row[order], column[order]
    # Shingles of few sets are counted pair by pair, those of many by a matrix product.
    few = uses[uses > 1][column] <= FEW_SETS if len(column) else np.empty(0, bool)
    counts = np.zeros(n * n, np.float32)
    rare_row, rare_column = row[few].astype(np.int64), column[few]
    for step in range(1, min(n, FEW_SETS)):
        at = np.flatnonzero(rare_column[step:] == rare_column[:-step])
        if not len(at):
            break
        pair, times = np.unique(rare_row[at] * n + rare_row[at + step], return_counts=True)
        counts[pair] += times
    shared = counts.reshape(n, n)
    shared += shared.T.copy()
    row, column = row[~few], column[~few]
    column = np.cumsum(np.concatenate([[0], column[1:] != column[:-1]])) if len(column) else column
    for low in range(0, int(column[-1]) + 1 if len(column) else 0, 2048):
        a, b = np.searchsorted(column, [low, low + 2048])
        part = np.zeros((n, int(column[b - 1]) + 1 - low), np.float32)
        part[row[a:b], column[a:b] - low] = 1
        shared += part @ part.T
    linked = shared * (100 + percent) >= percent * (sizes[:, None] + sizes[None, :])
    group = np.full(n, -1)
    for i in range(n):
        if group[i] < 0:
            front = np.array([i])
            while len(front):
                group[front] = i
                front = np.flatnonzero(linked[front].any(axis=0) & (group < 0))
    return group


def _check_families(percent: int):
    """Links between texts that arrive sorted by block, as stars around the first of a group."""

    def run(batches):
        block, ids, sets = None, [], []

        def result():
            group = linked_groups(sets, percent)
            own = np.array(ids)
            moved = np.flatnonzero(group != np.arange(len(group)))
            return pa.record_batch([own[moved], own[group[moved]]], names=["a", "b"])

        for batch in batches:
            blocks, docs = batch["block"].to_pylist(), batch["doc_id"].to_pylist()
            for i, s in distinct_shingles(batch["text"]):
                if blocks[i] != block and ids:
                    yield result()
                    ids, sets = [], []
                block = blocks[i]
                ids.append(docs[i])
                sets.append(s)
        if ids:
            yield result()

    return run


def _families(classes: DataFrame, edges: DataFrame) -> DataFrame:
    """(doc_id, block) of the classes that have candidates: the blocks in which they meet."""
    family = connected_components(edges)
    members = saved(classes.filter("n > 0").join(family, F.col("key") == F.col("node")).select("component", "rep", "n"))
    weights = members.groupBy("component").agg(
        F.ceil(F.greatest(F.count("*") / BLOCK_SETS, F.sum("n") / BLOCK_SHINGLES)).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("rep"), F.col("parts")).cast("int")
    meets = F.transform(F.sequence(F.lit(0), F.col("parts") - 1),
                        lambda other: F.struct(F.least(other, "part").alias("i"), F.greatest(other, "part").alias("j")))
    return (members.join(saved(weights), "component").withColumn("part", part)
            .select(F.col("rep").alias("doc_id"), "component", F.explode(meets).alias("cell"))
            .select("doc_id", F.xxhash64("component", "cell.i", "cell.j").alias("block")))


def similar_groups(documents: DataFrame, percent: int = 80) -> DataFrame:
    """Shingle-set size and linked group of every document of (doc_id, text).

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest doc_id reachable by
    links of at least ``percent`` / 100 Jaccard similarity. A document without words, or with
    null text, links with nothing, so that its component is itself. Equal rows stay as they
    are, one result each. A null doc_id takes part through equal texts only. Other columns
    are ignored.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    found = saved(texts.mapInArrow(_describe, "doc_id long, n long, key long, key2 long, counters binary"))
    described = found.filter("counters IS NULL").drop("counters")
    classes = saved(described.groupBy("key", "key2", "n").agg(F.min("doc_id").alias("rep")))
    counters = (found.filter("counters IS NOT NULL").select("counters").rdd
                .map(lambda row: np.frombuffer(row[0], np.int32).astype(np.int64))
                .treeAggregate(np.zeros(1 << LEVEL_BITS, np.int64), np.add, np.add))
    levels = rarity_levels(counters)
    total = int(counters.sum())

    boundary = subset_boundary(percent)
    buckets = max(16, total // 3 // POSTINGS_PER_BUCKET)
    postings = texts.mapInArrow(_postings(levels, buckets, percent, boundary),
                                "bucket int, keys array<long>, sets array<long>, needs array<int>")
    pairs = (postings.repartition(buckets, "bucket").sortWithinPartitions("bucket")
             .mapInArrow(_scan_lists, "a long, b long, shared int, need int, common int"))
    edges = pairs.groupBy("a", "b").agg(F.sum("shared").alias("shared"), F.min("need").alias("need"), F.sum("common").alias("common"))
    enough = F.col("shared") * 2 >= F.col("need")
    edges = saved(edges.filter(F.when(F.col("a") == F.col("b"), F.col("shared") >= F.col("need")).otherwise(enough | (F.col("common") > 0)))
                  .withColumn("enough", enough))
    partnered = edges.filter("a = b").select("b", (F.col("common") * 2 >= F.col("need")).alias("starred"))
    edges = edges.filter("a <> b").select("a", "b", "enough").join(partnered, "b").filter("enough OR starred").select("a", "b")
    blocks = saved(_families(classes, edges))

    meeting = texts.join(blocks, "doc_id").repartition("block").sortWithinPartitions("block")
    links = meeting.mapInArrow(_check_families(percent), "a long, b long")
    groups = connected_components(links)
    labels = saved(classes.join(groups, F.col("rep") == F.col("node"), "left")
                   .select("key", "key2", F.coalesce("component", "rep").alias("component_id")))
    own = F.when(F.col("n") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return described.join(labels, ["key", "key2"]).select("doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def similar_groups_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-duplicate documents at 0.8 Jaccard similarity of five-word shingles."""
    return similar_groups(spark.read.parquet(f"{tables_dir}/documents.parquet"))

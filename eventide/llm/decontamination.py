"""Finds documents that contain benchmark texts, also with their parts in another order.

Benchmark texts and documents are joined on shared runs of five words. Each joined pair is
tiled greedily: the longest run of words that both have is marked in both, then the longest
of what is left, and so on. A benchmark text that tiles cover far enough has leaked.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import saved
from eventide.llm.words import ALPHANUMERIC, chunks, mix, shingles, words

#: Shortest run of words that counts as a match.
LEAST_WORDS = 5
COVERED = 0.7
#: Bits of the filter that holds the hashes of benchmark runs: a fixed size, 4 MB.
FILTER_BITS = 25
_ROLL = np.uint64(0xD6E8FEB86659FD93)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Word hashes of every benchmark text and the hashes of its runs."""
    for batch in batches:
        rows = []
        for chunk in chunks(batch["text"]):
            found = words(chunk, ALPHANUMERIC)
            hashes, bounds = shingles(found, LEAST_WORDS)
            for i in range(len(bounds) - 1):
                rows.append((found.hashes[found.bounds[i]:found.bounds[i + 1]].view(np.int64),
                             np.unique(hashes[bounds[i]:bounds[i + 1]]).view(np.int64)))
        lists = [pa.array([r[k] for r in rows], pa.list_(pa.int64())) for k in (0, 1)]
        yield pa.record_batch([batch["item_id"], *lists], names=["item_id", "words", "runs"])


def _filter_of(runs: DataFrame) -> np.ndarray:
    """A bit table of all benchmark runs; its size does not depend on their number."""

    def mark(batches):
        bits = np.zeros(1 << FILTER_BITS, bool)
        for batch in batches:
            bits[(batch["run"].to_numpy().view(np.uint64) >> np.uint64(64 - FILTER_BITS)).astype(np.int64)] = True
        yield pa.record_batch([pa.array([np.packbits(bits).tobytes()])], names=["bits"])

    tables = runs.mapInArrow(mark, "bits binary").rdd.map(lambda row: np.frombuffer(row[0], np.uint8))
    return tables.treeAggregate(np.zeros(1 << FILTER_BITS - 3, np.uint8), np.bitwise_or, np.bitwise_or)


def _shared_parts(marked: np.ndarray):
    """The parts of documents that may match: word hashes, with a 0 between separate parts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.unpackbits(marked).astype(bool)
        for batch in batches:
            at, parts, runs = [], [], []
            for chunk in chunks(batch["text"]):
                found = words(chunk, ALPHANUMERIC)
                hashes, bounds = shingles(found, LEAST_WORDS)
                hits = np.flatnonzero(bits[(hashes >> np.uint64(64 - FILTER_BITS)).astype(np.int64)])
                rows = np.searchsorted(bounds, hits, "right") - 1
                for row in np.unique(rows):
                    own = hits[rows == row]
                    low, high = found.bounds[row], found.bounds[row + 1]
                    inside = np.zeros(high - low + LEAST_WORDS, np.int64)
                    np.add.at(inside, own - bounds[row], 1)
                    covered = np.convolve(inside, np.ones(LEAST_WORDS, np.int64))[:high - low] > 0
                    kept = np.where(covered, found.hashes[low:high], np.uint64(0))
                    kept = kept[covered | np.concatenate([[False], covered[:-1]])]
                    at.append(chunk.first_row + row)
                    parts.append(kept.view(np.int64))
                    runs.append(np.unique(hashes[own]).view(np.int64))
            lists = [pa.array(x, pa.list_(pa.int64())) for x in (parts, runs)]
            yield pa.record_batch([batch["doc_id"].take(pa.array(at, pa.int64())), *lists], names=["doc_id", "part", "runs"])

    return run


def _windows(sequence: np.ndarray, free: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of unmarked windows of ``size`` words and their Karp-Rabin hashes."""
    power = np.multiply.accumulate(np.full(len(sequence) + 1, _ROLL))
    total = np.concatenate([[np.uint64(0)], np.cumsum(sequence * power[:-1])])
    inverse = np.multiply.accumulate(np.full(len(sequence) + 1, np.uint64(pow(int(_ROLL), -1, 1 << 64))))
    taken = np.concatenate([[0], np.cumsum(~free)])
    starts = np.flatnonzero(taken[size:] == taken[:-size]) if size <= len(sequence) else np.empty(0, np.int64)
    return starts, mix((total[starts + size] - total[starts]) * inverse[starts])


def tiled_words(text: np.ndarray, other: np.ndarray, least: int = LEAST_WORDS) -> int:
    """Words of ``text`` that greedy tiles of at least ``least`` words find in ``other``.

    Both are arrays of word hashes; a 0 in ``other`` matches nothing. Each round marks the
    longest match of unmarked words, of equally long ones the first in ``text``.
    """
    free, free_other = np.ones(len(text), bool), other != 0
    high = min(len(text), len(other))
    while True:
        low, match = least, None
        while low <= high:  # the longest match, by halving
            size = (low + high) // 2 if match else low
            (a, x), (b, y) = _windows(text, free, size), _windows(other, free_other, size)
            both = np.flatnonzero(np.isin(x, y))
            if len(both):
                match = a[both[0]], b[np.flatnonzero(y == x[both[0]])[0]], size
                low = size + 1
            else:
                high = size - 1
        if match is None:
            return int((~free).sum())
        start, start_other, high = match
        free[start:start + high] = False
        free_other[start_other:start_other + high] = False


def _tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        covered = []
        for text, part in zip(batch["words"], batch["part"]):
            text, part = (x.values.to_numpy().view(np.uint64) for x in (text, part))
            covered.append(tiled_words(text, part, min(LEAST_WORDS, len(text))) / len(text))
        yield pa.record_batch([batch["doc_id"], batch["item_id"], pa.array(covered, pa.float64())],
                              names=["doc_id", "item_id", "coverage"])


def benchmark_leaks(documents: DataFrame, benchmark: DataFrame, covered: float = COVERED) -> DataFrame:
    """(doc_id, item_id, coverage) for every document that contains a benchmark text.

    ``coverage`` is the share of the benchmark text's words that tiles cover, ``covered`` at
    least. Words are runs of letters and digits, whatever their case. A benchmark text of
    fewer than five words leaks only as the whole text of a document. Null and empty texts
    leak nothing. Repeated rows give one result, and rows without an id are left out. Other
    columns are ignored.
    """
    items = saved(benchmark.filter("item_id IS NOT NULL").select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                  .mapInArrow(_runs, "item_id long, words array<long>, runs array<long>").filter("size(words) > 0"))
    runs = saved(items.select("item_id", F.explode("runs").alias("run")).distinct())
    marked = _filter_of(runs.select("run"))
    parts = saved(documents.filter("doc_id IS NOT NULL").select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
                  .mapInArrow(_shared_parts(marked), "doc_id long, part array<long>, runs array<long>")
                  .withColumn("part_id", F.xxhash64("doc_id", "part")).dropDuplicates(["part_id"]))
    pairs = parts.select("part_id", F.explode("runs").alias("run")).join(runs, "run").select("part_id", "item_id").distinct()
    tiles = pairs.join(parts.drop("runs"), "part_id").join(items.select("item_id", "words"), "item_id")
    return (tiles.select("doc_id", "item_id", "part", "words")
            .mapInArrow(_tile, "doc_id long, item_id long, coverage double")
            .filter(F.col("coverage") >= covered)
            .groupBy("doc_id", "item_id").agg(F.max("coverage").alias("coverage")))


def benchmark_leaks_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents that contain benchmark texts, with the texts they contain."""
    return benchmark_leaks(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                           spark.read.parquet(f"{tables_dir}/benchmark.parquet"))

"""Exact search for the vectors with the largest inner product, block by block.

Vectors are dealt to shards and queries to groups; each pair of both is one unit of work.
Within a shard, similar vectors stand in blocks that know the range of every component. These
ranges bound what any vector of the block can score. Each query visits the blocks from the
highest bound down and stops when a bound falls below its k-th best score.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import saved

SHARD_VECTORS, GROUP_QUERIES = 16_384, 2048
BLOCK_VECTORS = 256
SCALE = 64


def _blocks(vectors: np.ndarray, ids: np.ndarray) -> list[np.ndarray]:
    """Rows of similar vectors: each joins the nearest of some vectors spread over the shard."""
    seeds = vectors[np.linspace(0, len(vectors) - 1, min(len(vectors), 64)).astype(int)]
    distance = (seeds ** 2).sum(axis=1) - 2 * vectors @ seeds.T
    order = np.lexsort((ids, distance.argmin(axis=1)))
    return np.array_split(order, -(-len(order) // BLOCK_VECTORS))


def top_scores(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of each query's k best vectors, best first; -1 where there are fewer.

    Ties go to the smaller id. A query's own id is left out.
    """
    order = np.argsort(ids)
    vectors, ids = vectors[order], ids[order]
    blocks = _blocks(vectors, ids)
    high = np.array([vectors[b].max(axis=0) for b in blocks])
    low = np.array([vectors[b].min(axis=0) for b in blocks])
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    visits = np.argsort(-bounds, axis=1, kind="stable")
    best = np.full((len(queries), k), -np.inf)
    named = np.full((len(queries), k), -1)
    live = np.arange(len(queries))
    for turn in range(len(blocks)):
        block = visits[live, turn]
        open_ = bounds[live, block] >= best[live, -1]
        live, block = live[open_], block[open_]
        for b in np.unique(block):
            rows, own = live[block == b], blocks[b]
            scores = queries[rows] @ vectors[own].T
            scores[query_ids[rows][:, None] == ids[own][None, :]] = -np.inf
            scores = np.hstack([best[rows], scores])
            names = np.hstack([named[rows], np.broadcast_to(ids[own], (len(rows), len(own)))])
            first = np.lexsort((names, -scores), axis=1)[:, :k]
            best[rows] = np.take_along_axis(scores, first, axis=1)
            named[rows] = np.where(np.isfinite(best[rows]), np.take_along_axis(names, first, axis=1), -1)
    return named, best


def _search(k: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Units arrive one after the other, each with its queries and vectors."""
        unit, parts = None, []

        def result():
            ids, asks = (np.concatenate([p[i] for p in parts]) for i in (0, 1))
            rows = [row for p in parts for row in p[2]]
            # Whole numbers stay exact in doubles up to 2^53.
            table = np.zeros((len(rows), max(map(len, rows))))
            for i, row in enumerate(rows):
                table[i, :len(row)] = row
            named, best = top_scores(table[asks], ids[asks], table[~asks], ids[~asks], k) if (~asks).any() else (np.empty((0, k)), np.empty((0, k)))
            found = named >= 0 if len(named) else named.astype(bool)
            owner = np.broadcast_to(ids[asks][:len(named), None], named.shape)
            return pa.record_batch([pa.array(owner[found], pa.int64()), pa.array(named[found].astype(np.int64)),
                                    pa.array(best[found].astype(np.int64))], names=["query_id", "vec_id", "score"])

        for batch in batches:
            units = batch["unit"].to_numpy()
            cuts = [0, *(np.flatnonzero(units[1:] != units[:-1]) + 1), batch.num_rows] if batch.num_rows else []
            for a, b in zip(cuts, cuts[1:]):
                if units[a] != unit and parts:
                    yield result()
                    parts = []
                unit, part = units[a], batch.slice(a, b - a)
                ids = part["vec_id"].to_numpy()
                offsets = part["vector"].offsets.to_numpy()
                values = part["vector"].values.to_numpy()
                parts.append((ids, part["asks"].to_numpy(zero_copy_only=False), [values[x:y] for x, y in zip(offsets, offsets[1:])]))
        if parts:
            yield result()

    return run


def nearest_vectors(embeddings: DataFrame, every: int = 20, k: int = 20) -> DataFrame:
    """(query_id, rank, vec_id, score): the k best scores of each query over (vec_id, embedding).

    Queries are the rows whose id is divisible by ``every``; candidates are all other ids.
    Components become floor(64 * x), the score is their inner product, and ties go to the
    smaller id. Vectors that are null or hold null or non-finite components take no part, nor do
    rows without id. Shorter vectors count as padded with zeros. An id that occurs again counts
    once, with its smallest vector. Other columns are ignored.
    """
    number = F.col("embedding").cast("array<double>")
    usable = embeddings.filter(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull()
                               & F.forall(number, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))))
    vectors = saved(usable.select(F.col("vec_id").cast("long").alias("vec_id"),
                                  F.transform(number, lambda x: F.floor(x * SCALE).cast("double")).alias("vector"))
                    .groupBy("vec_id").agg(F.min("vector").alias("vector")))
    asked = vectors.filter(F.col("vec_id") % every == 0)
    shards, groups = -(-max(1, vectors.count()) // SHARD_VECTORS), -(-max(1, asked.count()) // GROUP_QUERIES)
    dealt = lambda n, salt: F.pmod(F.xxhash64("vec_id", F.lit(salt)), F.lit(n))
    unit = lambda shard, group: (shard * groups + group).alias("unit")
    all_of = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    work = (vectors.withColumn("g", all_of(groups)).select(unit(dealt(shards, 1), F.col("g")), F.lit(False).alias("asks"), "vec_id", "vector")
            .union(asked.withColumn("s", all_of(shards)).select(unit(F.col("s"), dealt(groups, 2)), F.lit(True), "vec_id", "vector")))
    found = (work.repartition(shards * groups, "unit").sortWithinPartitions("unit")
             .mapInArrow(_search(k), "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


#: The same result by scoring every pair, in DuckDB SQL.
NEAREST_VECTORS_SQL = """
WITH vectors AS (
  SELECT vec_id, list_transform(embedding, lambda x: floor(64 * x::DOUBLE)) AS v FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL OR NOT isfinite(x))) = 0),
scores AS (
  SELECT q.vec_id AS query_id, c.vec_id, list_inner_product(q.v, c.v)::BIGINT AS score
  FROM vectors q JOIN vectors c ON q.vec_id % 20 = 0 AND q.vec_id <> c.vec_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= 20
"""


def nearest_vectors_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors that score highest for every 20th vector."""
    return nearest_vectors(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))

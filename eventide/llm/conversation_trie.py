"""The trie of all conversations' beginnings: which turns conversations share, and how much.

Every distinct sequence of first turns is a node. Spark's ROLLUP over positional turn columns
counts all beginnings at once. Eight turns make one row; a longer conversation goes on in
further rows, which are grouped by the node at which the row before them ended. A node is known
by a hash of its turns that can be carried on from row to row, so that one pass covers
conversations of any length.

A node is named by its depth and its smallest member. The members that share a node but do not
name it save its text; so what a subtree saves is a sum over its conversations, and a second
ROLLUP gives it without walking the trie.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import written

#: Turns of one row.
WIDTH = 8
#: Rows of one conversation that one window takes, and ids that one piece of text joins.
STRETCH = 1024
NODE = ["k1", "k2", "depth"]


def with_earlier(rows: DataFrame, stretch: Column, order: list[str | Column], totals: dict) -> DataFrame:
    """Add totals over all earlier rows of the same conversation.

    ``totals`` maps a new column to (aggregate of a stretch, how stretches combine). A long
    conversation is cut into stretches, so that no task needs all of its rows.
    """
    rows = rows.withColumn("_stretch", stretch)
    inner = Window.partitionBy("conv_id", "_stretch").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    outer = Window.partitionBy("conv_id").orderBy("_stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("conv_id", "_stretch").agg(*(total.alias(name) for name, (total, _) in totals.items()))
    first = F.min("_stretch").over(Window.partitionBy("conv_id"))
    sums = sums.select("conv_id", "_stretch", first.alias("_first"), *(combine(name).over(outer).alias(f"_{name}") for name, (_, combine) in totals.items()))
    sums = written(sums.filter("_stretch > _first").drop("_first"))
    rows = rows.select("*", *(total.over(inner).alias(name) for name, (total, _) in totals.items()))
    out = rows.join(sums, ["conv_id", "_stretch"], "left")
    for name, (_, combine) in totals.items():
        own, before = (F.coalesce(c, F.lit(0)) for c in (name, f"_{name}"))
        out = out.withColumn(name, own.bitwiseXOR(before) if combine is F.bit_xor else own + before)
    return out.drop("_stretch", *(f"_{name}" for name in totals))


def in_order(conversations: DataFrame) -> DataFrame:
    """(conv_id, depth, role, text): every turn with its place in its conversation, from 1.

    Turns are ordered by ``turn``, null first, and equal ones by role and text. A null role or
    text counts as empty; rows without ``conv_id`` are left out, as are other columns.
    """
    turns = conversations.filter("conv_id IS NOT NULL").select(
        F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
        *(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")))
    stretch = F.coalesce(F.floor(F.col("turn") / STRETCH), F.lit(-1 << 62))
    turns = with_earlier(turns, stretch, [F.asc_nulls_first("turn"), "role", "text"], {"depth": (F.count("*"), F.sum)})
    return turns.select("conv_id", (F.col("depth") + 1).alias("depth"), "role", "text")


def _turn_keys(turn: Column, depth: Column) -> list[Column]:
    """What a turn adds, by exclusive or, to the two hashes of a sequence."""
    return [F.xxhash64(F.lit(salt), turn["h1"], turn["h2"], depth.cast("long")) for salt in (2, 3)]


def _rows(turns: DataFrame, ids: DataFrame) -> DataFrame:
    """Rows of ``WIDTH`` turns t1, t2, ... with the hash and the bytes of all turns before them."""
    place = F.pmod(F.col("depth") - 1, F.lit(WIDTH))
    block = F.floor((F.col("depth") - 1) / WIDTH)
    parts = [F.max(F.when(place == i, F.col(c))).alias(f"{c}_{i + 1}") for i in range(WIDTH) for c in ("h1", "h2", "bytes")]
    keys = _turn_keys(F.struct("h1", "h2"), F.col("depth"))
    rows = turns.groupBy("conv_id", block.alias("block")).agg(
        *parts, F.bit_xor(keys[0]).alias("x1"), F.bit_xor(keys[1]).alias("x2"), F.sum("bytes").alias("size"))
    rows = with_earlier(rows, F.floor(F.col("block") / STRETCH), ["block"], {
        "k1": (F.bit_xor("x1"), F.bit_xor), "k2": (F.bit_xor("x2"), F.bit_xor), "before": (F.sum("size"), F.sum)})
    turn = [F.when(F.col(f"h1_{i}").isNotNull(), F.struct(*(F.col(f"{c}_{i}").alias(c) for c in ("h1", "h2", "bytes")))).alias(f"t{i}")
            for i in range(1, WIDTH + 1)]
    rows = rows.select("conv_id", "block", "k1", "k2", "before", *turn)
    # A conversation without turns belongs to the root.
    return ids.join(rows, "conv_id", "left").fillna(0, ["block", "k1", "k2", "before"])


def _rolled_up(rows: DataFrame, totals: str) -> DataFrame:
    """Each node's key, its parent's, its depth and the bytes before its last turn, and ``totals``."""
    names = [f"t{i}" for i in range(1, WIDTH + 1)]
    groups = rows.sparkSession.sql(
        f"SELECT block, k1, k2, before, {', '.join(names)}, {WIDTH} - bit_count(grouping_id()) AS level, {totals} "
        f"FROM {{rows}} GROUP BY block, k1, k2, before, ROLLUP({', '.join(names)})", rows=rows)
    # Beyond a conversation's end a turn column is null without being rolled up; level 0 is the node of the row before.
    filled = sum((F.col(n).isNotNull().cast("int") for n in names), F.lit(0))
    groups = groups.filter((F.col("level") == filled) & ((F.col("level") > 0) | (F.col("block") == 0)))
    keys = [_turn_keys(F.col(n), F.col("block") * WIDTH + i) for i, n in enumerate(names, 1)]
    last = [F.element_at(F.array(*(key[i] for key in keys)), F.greatest("level", F.lit(1))) for i in (0, 1)]
    own = []
    for i, start in enumerate(("k1", "k2")):
        steps = [F.when(F.col(n).isNotNull(), key[i]).otherwise(0) for n, key in zip(names, keys)]
        own.append(list(accumulate([F.col(start), *steps], lambda a, b: a.bitwiseXOR(b)))[-1])
    sizes = [F.when(F.col("level") > i, F.col(n)["bytes"]).otherwise(0) for i, n in enumerate(names, 1)]
    top = F.col("level") == 0
    extra = [c for c in groups.columns if c not in {"block", "k1", "k2", "before", *names}]
    return groups.select(own[0].alias("k1"), own[1].alias("k2"), (F.col("block") * WIDTH + F.col("level")).alias("depth"),
                         *(F.when(~top, o.bitwiseXOR(x)).alias(f"parent_{k}") for o, x, k in zip(own, last, ("k1", "k2"))),
                         (F.col("before") + sum(sizes, F.lit(0))).alias("before"), *extra)


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of the ids of each node, which arrive in order and in pieces."""
    node, digest = None, None
    for batch in batches:
        done = []
        for *key, ids in zip(*(batch[c].to_pylist() for c in [*NODE, "ids"])):
            if key != node:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = key, sha256(ids.encode())
            else:
                digest.update(b"," + ids.encode())
        yield _digests(done)
    if node:
        yield _digests([(*node, digest.hexdigest())])


def _digests(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names=[*NODE, "ends_sha256"])


def conversation_trie(conversations: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """The trie of conversations given as (conv_id, turn, role, text), ordered as by ``in_order``.

    Returns one row per node, the root included: ``conv_id`` (the smallest member), ``depth``,
    ``parent_conv_id`` (null for the root), ``n_convs`` (members), ``n_children``, ``n_leaves``
    (childless nodes in its subtree), ``saved_tokens`` (over its subtree, the bytes of each
    node's last text times the members beyond the first) and ``ends_sha256`` (hash of the
    comma-joined ids that end at the node).

    ``ids`` (conv_id) names all conversations, for those without turns, which are members of the
    root only. Repeated rows are turns of their own. Without any conversation there is no node.
    """
    turns = written(in_order(conversations).select(
        "conv_id", "depth", F.xxhash64("role", "text").alias("h1"), F.xxhash64(F.lit(1), "role", "text").alias("h2"),
        F.octet_length("text").cast("long").alias("bytes")))
    ids = (turns if ids is None else ids).select("conv_id").distinct()
    rows = written(_rows(turns, ids))
    sizes = turns.groupBy("conv_id").agg(F.max("depth").alias("length"), F.sum("bytes").alias("total"))
    rows = written(rows.join(ids.join(sizes, "conv_id", "left").fillna(0), "conv_id"))
    nodes = written(_rolled_up(rows, "min(conv_id) AS conv_id, count(*) AS n_convs, max(length) AS longest"))

    # From this node on a conversation is the smallest member of its nodes; until there it saves text.
    own = written(nodes.groupBy("conv_id").agg(F.min("before").alias("shared"), F.max((F.col("depth") == F.col("longest")).cast("int")).alias("leaf")))
    rows = rows.join(own, "conv_id", "left").withColumn("shared", F.coalesce("shared", "total")).fillna(0, ["leaf"])
    until = list(accumulate([F.col("before"), *(F.coalesce(F.col(f"t{i}")["bytes"], F.lit(0)) for i in range(1, WIDTH))]))
    rows = rows.select("*", *(F.greatest(F.lit(0), F.col("shared") - b).alias(f"s{i}") for i, b in enumerate(until, 1)))
    sums = ", ".join(f"sum(s{i})" for i in range(1, WIDTH + 1))
    saved = _rolled_up(rows, f"sum(leaf) AS n_leaves, element_at(array({sums}), greatest({WIDTH} - bit_count(grouping_id()), 1)) AS saved_tokens")

    full = _full_keys(rows)
    pieces = full.groupBy(*NODE, F.floor(F.col("conv_id") / STRETCH).alias("piece")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string")), ",").alias("ids"))
    ends = (pieces.repartition(*NODE).sortWithinPartitions(*NODE, "piece").select(*NODE, "ids")
            .mapInArrow(_hash_ends, "k1 long, k2 long, depth long, ends_sha256 string"))

    children = nodes.filter("depth > 0").groupBy(F.col("parent_k1").alias("k1"), F.col("parent_k2").alias("k2"), (F.col("depth") - 1).alias("depth")).agg(
        F.count("*").alias("n_children"))
    # Only where a conversation leaves a smaller one does its parent have another name.
    parents = nodes.select(F.col("k1").alias("parent_k1"), F.col("k2").alias("parent_k2"), (F.col("depth") + 1).alias("depth"), F.col("conv_id").alias("parent_conv_id"))
    named = nodes.select(*NODE, "parent_k1", "parent_k2", "conv_id", "n_convs").join(parents, ["parent_k1", "parent_k2", "depth"], "left")
    return (named.join(saved.select(*NODE, "n_leaves", "saved_tokens"), NODE).join(children, NODE, "left").join(ends, NODE, "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.lit(sha256().hexdigest())).alias("ends_sha256")))


def _full_keys(rows: DataFrame) -> DataFrame:
    """The node at which each conversation ends."""
    last = rows.filter(F.col("block") == F.floor(F.greatest(F.col("length") - 1, F.lit(0)) / WIDTH))
    keys = []
    for i, start in enumerate(("k1", "k2")):
        steps = [F.when(F.col(f"t{n}").isNotNull(), _turn_keys(F.col(f"t{n}"), F.col("block") * WIDTH + n)[i]).otherwise(0) for n in range(1, WIDTH + 1)]
        keys.append(list(accumulate([F.col(start), *steps], lambda a, b: a.bitwiseXOR(b)))[-1])
    return last.select("conv_id", keys[0].alias("k1"), keys[1].alias("k2"), F.col("length").alias("depth"))



def conversation_trie_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The trie of the conversations table."""
    return conversation_trie(spark.read.parquet(f"{tables_dir}/conversations.parquet"))

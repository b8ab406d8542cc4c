"""Mixes overlapping sources to target weights by a minimum-cost flow.

Sources overlap where they publish the same text. Documents are summed by membership pattern,
the set of sources that share their text. Words flow from each pattern through its sources to
their targets, and taking a pattern's texts again costs more each time. The cheapest flow
therefore meets the targets with as few repetitions as possible. It says how many words to
take per pattern and source; seeded documents then make up that number. What whole documents
leave over or lack is evened out by choosing anew how often some of each source are taken.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from eventide.llm.components import saved, written
from eventide.llm.words import word_counts

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: No document is taken more often than this.
MOST_REPEATS = 3
#: Documents are drawn in so many steps; within the step that meets the target, one by one.
STEPS = 1024
#: So many documents of each source even out its sum at most.
FITTED = 64
#: Sums are told apart to this part of what those documents shall give.
FINENESS = 500_000
#: A sum this near to its target is left as it is.
NEAR = 0.005


def targets(sizes: list[int], weights: list[float], most: int = MOST_REPEATS) -> list[float]:
    """Share the sum of ``sizes`` by weight, with at most ``most`` times its size for each.

    What a source cannot take is shared by weight among the others until none is above.
    """
    left, full = float(sum(sizes)), np.zeros(len(sizes), bool)
    out, size, weight = np.zeros(len(sizes)), np.array(sizes, float), np.array(weights, float)
    while True:
        out[~full] = left * weight[~full] / max(weight[~full].sum(), 1e-300)
        above = ~full & (out > most * size)
        if not above.any():
            return out.tolist()
        out[above] = most * size[above]
        left -= out[above].sum()
        full |= above


class Flow:
    """Sends words from patterns through sources to their targets, in whole words.

    Entry ``i`` says that ``source[i]`` can still take ``room[i]`` words of ``pattern[i]``. All
    patterns that lead from one source to another are moved at once, so the number of steps
    depends on the sources and hardly on the patterns.
    """

    def __init__(self, pattern: np.ndarray, source: np.ndarray, room: np.ndarray, quota: np.ndarray):
        self.pattern, self.source, self.room, self.open = pattern, source, room.copy(), quota.copy()
        self.sent = np.zeros_like(room)
        patterns = int(pattern.max(initial=-1)) + 1
        self.supply, self._entry = np.zeros(patterns, np.int64), np.full(patterns, -1)
        order = np.argsort(source, kind="stable")
        self._of = np.split(order, np.searchsorted(source[order], np.arange(1, len(quota))))

    def run(self) -> None:
        """Send as much of the supply as possible."""
        while path := self._path():
            hops = list(zip(path, path[1:]))
            into = self._of[path[0]]
            fresh = np.minimum(self.supply[self.pattern[into]], self.room[into])
            words = min([fresh.sum(), self.open[path[-1]], *(self._between(*hop)[2].sum() for hop in hops)])
            # From the end backwards, so that each step only makes room for the one before.
            for hop in reversed(hops):
                left, right, most = self._between(*hop)
                moved = self._first(most, words)
                self._send(left, -moved)
                self._send(right, moved)
            fresh = self._first(fresh, words)
            self._send(into, fresh)
            self.supply[self.pattern[into]] -= fresh
            self.open[path[-1]] -= words

    def _send(self, entries: np.ndarray, words: np.ndarray) -> None:
        self.sent[entries] += words
        self.room[entries] -= words

    @staticmethod
    def _first(most: np.ndarray, words: int) -> np.ndarray:
        """``words`` in all, taken from the first entries that have any."""
        return np.clip(words - (np.cumsum(most) - most), 0, most)

    def _between(self, a: int, b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Entries in source ``a``, those of the same patterns in ``b``, and the words that can move over."""
        self._entry[self.pattern[self._of[a]]] = self._of[a]
        left = self._entry[self.pattern[self._of[b]]]
        self._entry[self.pattern[self._of[a]]] = -1
        left, right = left[left >= 0], self._of[b][left >= 0]
        return left, right, np.minimum(self.sent[left], self.room[right])

    def _path(self) -> list[int]:
        """The fewest sources that lead from a pattern with supply to an open target, or none."""
        came = np.full(len(self.open), -2)  # the source before; -1 for none, -2 where not reached
        through = np.where(self.supply > 0, -1, -2)  # the same for patterns
        while True:
            free = (self.room > 0) & (through[self.pattern] > -2) & (came[self.source] == -2)
            reached = np.unique(self.source[free])
            if not len(reached):
                return []
            came[self.source[free]] = through[self.pattern[free]]
            if (ends := reached[self.open[reached] > 0]).size:
                path = [int(ends[0])]
                while came[path[-1]] >= 0:
                    path.append(int(came[path[-1]]))
                return path[::-1]
            back = (self.sent > 0) & np.isin(self.source, reached) & (through[self.pattern] == -2)
            through[self.pattern[back]] = self.source[back]


def route_words(pattern: np.ndarray, source: np.ndarray, words: np.ndarray, once: np.ndarray, quota: list[float],
                most: int = MOST_REPEATS) -> np.ndarray:
    """Words to take of each entry: the ``words`` that the documents of a pattern have in a source.

    Patterns and sources are numbers from 0. ``once`` has the words of each pattern's distinct
    texts, ``quota`` the target of each source.
    """
    flow = Flow(pattern, source, most * words, np.rint(quota).astype(np.int64))
    total = np.zeros(len(once), np.int64)
    np.add.at(total, pattern, most * words)
    # The first use of each text is free, the next costs 1, and so on; beyond some uses (only
    # texts with very many copies get there) the cost stays level. Cheaper uses all go first.
    for cost in range(most + 1):
        supply = np.minimum(once, total) if cost < most else total
        total = total - supply
        flow.supply += supply
        flow.run()
    return flow.sent


def route(capacity: dict[tuple[str, int], float], once: dict[str, float], quota: list[float], most: int = MOST_REPEATS) -> dict[tuple[str, int], float]:
    """``route_words`` for named patterns: words to take per (pattern, source)."""
    number = {name: i for i, name in enumerate(once)}
    sent = route_words(np.array([number[name] for name, _ in capacity], np.int64), np.array([source for _, source in capacity], np.int64),
                       np.array(list(capacity.values()), np.int64), np.array(list(once.values()), np.int64), quota, most)
    return dict(zip(capacity, sent.astype(float).tolist()))


def fit_repeats(sizes: list[int], goal: int, most: int = MOST_REPEATS, near: float = 0) -> list[int]:
    """How often to take each size, so that the sum comes nearest to ``goal``.

    Sizes are taken up to ``most`` times, but no oftener than it takes to come within ``near``.
    """
    if goal <= 0:
        return [0] * len(sizes)
    unit = max(1, goal // FINENESS)
    steps, middle = [round(size / unit) for size in sizes], round(goal / unit)
    best, least = [0] * len(sizes), goal
    for limit in range(1, most + 1):
        # Bit i says that the sizes so far can add up to i. Beyond twice the goal, nothing is nearer.
        reached = [1]
        for step in steps:
            sums = reached[-1]
            if step <= 2 * middle:
                for _ in range(limit):
                    sums |= sums << step & (2 << 2 * middle) - 1
            reached.append(sums)
        below = (reached[-1] & (2 << middle) - 1).bit_length() - 1
        above = reached[-1] >> middle
        above = middle + (above & -above).bit_length() - 1 if above else below
        left = below if middle - below <= above - middle or above < middle else above
        counts = []
        for sums, step in zip(reached[-2::-1], steps[::-1]):
            counts.append(next(n for n in range(limit + 1) if n * step <= left and sums >> left - n * step & 1))
            left -= counts[-1] * step
        counts.reverse()
        distance = abs(goal - sum(n * size for n, size in zip(counts, sizes)))
        if distance < least:
            best, least = counts, distance
        if least <= near:
            break
    return best


@F.arrow_udf(LongType())
def _size(text: pa.Array) -> pa.Array:
    return pa.array(word_counts(text))


def mix_sources(documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, most: int = MOST_REPEATS, seed: int = 17) -> DataFrame:
    """How many words a mix takes of every document of (doc_id, text, source).

    Returns ``doc_id``, ``source``, ``size`` (words of the text), ``source_size``, ``target``
    (both of its source), ``taken`` (a multiple of ``size``, up to ``most`` times) and
    ``repeats``. Sources take the weights in code-point order of their names, null last, and
    share all words; see ``targets``. Null texts have no words. The same seed gives the same
    mix; repeated rows are drawn together. Other columns are ignored.
    """
    text = F.col("text").cast("string")
    sized = saved(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"), _size(text).alias("size"),
                                   F.xxhash64(text, F.lit(seed)).alias("content")))
    sources = sorted(sized.groupBy("source").agg(F.sum("size").alias("size")).collect(), key=lambda r: (r.source is None, r.source))
    quota = targets([r["size"] for r in sources], [weights[i % len(weights)] for i in range(len(sources))], most)
    spark = documents.sparkSession
    goals = written(spark.createDataFrame([(r.source, i, r["size"], q) for i, (r, q) in enumerate(zip(sources, quota))],
                                          "name string, number int, source_size long, target double"))
    named = sized.join(goals, F.col("source").eqNullSafe(F.col("name"))).drop("name")

    # A text that only one source has belongs to that source's own pattern.
    shared = saved(named.groupBy("content").agg(F.array_sort(F.collect_set("number")).alias("members"), F.max("size").alias("once"))
                   .filter(F.size("members") > 1))
    shared = shared.select("content", "once", F.array_join("members", " ").alias("pattern"))
    placed = saved(named.join(shared.select("content", "pattern"), "content", "left")
                   .withColumn("pattern", F.coalesce("pattern", F.col("number").cast("string")))
                   .withColumn("draw", F.xxhash64("doc_id", "content", F.lit(seed))))

    once = shared.groupBy("pattern").agg(F.sum("once").alias("once"))
    held = (placed.groupBy("pattern", "number").agg(F.sum("size").alias("words")).join(once, "pattern", "left")
            .withColumn("once", F.coalesce("once", "words")).toArrow().sort_by([("pattern", "ascending"), ("number", "ascending")]))
    number, words, each = (held[name].to_numpy().astype(np.int64) for name in ("number", "words", "once"))
    _, first, pattern = np.unique(pc.rank(held["pattern"], tiebreaker="min").to_numpy(), return_index=True, return_inverse=True)
    every, more = np.divmod(route_words(pattern, number, words, each[first], quota, most), np.maximum(words, 1))
    plan = pa.table({"pattern": held["pattern"], "number": held["number"], "every": every.astype(float), "more": more.astype(float)})
    plan = written(spark.createDataFrame(plan, "pattern string, number int, every double, more double"))
    return _even_out(saved(_draw(placed.join(plan, ["pattern", "number"]))), most)


def _even_out(drawn: DataFrame, most: int) -> DataFrame:
    """Choose anew how often a few documents of a source are taken where its sum misses the target."""
    taken = drawn.groupBy("number").agg(F.sum(F.col("repeats") * F.col("size")).alias("all"), F.first("target").alias("target"))
    rank = F.row_number().over(Window.partitionBy("number").orderBy("draw"))
    some = (drawn.filter("size > 0").groupBy("number", "draw").agg(F.sum("size").alias("size"), F.sum(F.col("repeats") * F.col("size")).alias("own"))
            .withColumn("rank", rank).filter(F.col("rank") <= FITTED))

    def fit(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("rank")
        target = rows["target"].iloc[0]
        missing = round(target) - int(rows["all"].iloc[0])
        best, least, some = rows[:0].assign(fitted=0), abs(missing), 1
        while least > NEAR * target and some < 2 * len(rows):
            part = rows[:some]
            goal = missing + int(part["own"].sum())
            part = part.assign(fitted=fit_repeats(part["size"].tolist(), goal, most, NEAR * target))
            distance = abs(goal - int((part["fitted"] * part["size"]).sum()))
            if distance < least:
                best, least = part, distance
            some *= 2
        return best[["number", "draw", "fitted"]]

    fitted = written(some.join(taken, "number").groupBy("number").applyInPandas(fit, "number int, draw long, fitted long"))
    repeats = F.coalesce(F.when(F.col("size") > 0, F.col("fitted")), F.col("repeats"))
    return (drawn.join(fitted, ["number", "draw"], "left")
            .select("doc_id", "source", "size", "source_size", "target", (repeats * F.col("size")).alias("taken"), repeats.alias("repeats")))


def _draw(planned: DataFrame) -> DataFrame:
    """Take every document ``every`` times and seeded ones once more until ``more`` is met.

    The rest is met per source: drawn in order of their random number against what their
    pattern still needs. Sums per step find the step in which a source meets its rest, and
    only that step's documents are counted one by one.
    """
    steps = F.pmod(F.col("draw"), F.lit(STEPS)).cast("int")
    planned = planned.withColumn("step", steps)
    group = ["pattern", "number"]
    by_step = planned.groupBy(*group, "step").agg(F.sum("size").alias("words"), F.first("more").alias("more"))
    before = F.coalesce(F.sum("words").over(Window.partitionBy(*group).orderBy("step").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    by_step = by_step.withColumn("before", before)
    # The step that crosses the target in each group, and how many words it may still give.
    edge = written(by_step.filter((F.col("before") < F.col("more")) & (F.col("before") + F.col("words") >= F.col("more")))
                   .select(*group, F.col("step").alias("edge"), (F.col("more") - F.col("before")).alias("open")))
    placed = saved(planned.join(edge, group, "left"))
    last = placed.filter("step = edge")
    running = F.sum("size").over(Window.partitionBy(*group).orderBy("draw").rangeBetween(Window.unboundedPreceding, 0))
    # A document that crosses the target is taken if more than half of it fits.
    last = last.withColumn("again", running - F.col("size") / 2 < F.col("open"))
    rest = placed.filter("edge IS NULL OR step <> edge").withColumn("again", F.coalesce(F.col("step") < F.col("edge"), F.lit(False)))
    repeats = (F.col("every") + F.col("again").cast("int")).cast("long")
    return rest.unionByName(last).select("doc_id", "source", "number", "draw", "size", "source_size", "target", repeats.alias("repeats"))


def mix_sources_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words to take of every document so that sources keep their target weights."""
    return mix_sources(spark.read.parquet(f"{tables_dir}/documents.parquet"))

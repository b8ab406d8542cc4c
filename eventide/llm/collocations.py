"""Phrases whose words stand together more often than chance would have it, per language.

A phrase can only be frequent if all shorter phrases in it are. So phrases are counted by
growing length: the frequent ones of each length go to all tasks as a double-array trie, and
there numpy moves the states of all text positions through it, word by word. Where the phrase
at a position and the one at the next both live, their union is a candidate. Tasks count the
candidates that they meet, and Spark adds up the counts.

A trie holds a bounded number of phrases. Where there are more, several tries share them by
their first word, and each is taken over the texts in turn.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.llm.components import written
from eventide.llm.words import Chunk, Words, byte_codes, chunks, mix, words

#: Phrases that one trie holds at most, or a little more: about 100 MB in a worker.
TRIE_PHRASES = 2_000_000
#: Positions whose candidates a task counts at once.
HELD = 2_000_000
#: Marks that end a piece of text: no phrase reaches across one.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_IN_PIECES = byte_codes(lambda b: b not in b" \t" + PIECE_ENDS)
_ENDS = np.isin(np.arange(256), list(PIECE_ENDS))


class Trie:
    """A double-array trie over numbered words.

    ``base[state] + symbol`` is the next state, and right only if ``check`` there names the
    state again. A word is two symbols, its number's quotient and remainder by ``radix``, which
    keeps rows short however many words there are.
    """

    def __init__(self, keys: np.ndarray, prefixes: np.ndarray, last: np.ndarray, lengths: np.ndarray):
        """Phrases by key: the key of the phrase without its last word (0: none), and that word."""
        self.alphabet = np.unique(last)
        self.radix = int(np.sqrt(len(self.alphabet))) + 1
        self.base, self.check = np.zeros(1, np.int32), np.full(1, -1, np.int32)
        self.keys = np.zeros(1, np.int64)
        number = np.searchsorted(self.alphabet, last)
        order = np.argsort(keys)
        states = np.zeros(len(keys), np.int32)
        for length in range(1, int(lengths.max(initial=0)) + 1):
            at = np.flatnonzero(lengths == length)
            parents = states[order[np.searchsorted(keys, prefixes[at], sorter=order)]] if length > 1 else np.zeros(len(at), np.int32)
            middle = self._add(parents, number[at] // self.radix)
            states[at] = self._add(middle, number[at] % self.radix)
            self.keys = np.concatenate([self.keys, np.zeros(len(self.check) - len(self.keys), np.int64)])
            self.keys[states[at]] = keys[at]

    def _add(self, parents: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Give parents without children their children, and return each row's child."""
        edges, place = np.unique(parents.astype(np.int64) * self.radix + symbols, return_inverse=True)
        parent, symbol = (edges // self.radix).astype(np.int32), (edges % self.radix).astype(np.int32)
        first = np.flatnonzero(np.diff(parent, prepend=-1))
        sizes = np.diff(np.append(first, len(parent)))
        end = len(self.check)
        # Rows of several children take free places, or else a stretch of their own; those of one child fill the gaps.
        room = end + 4 * self.radix + 2 * len(edges)
        check = np.concatenate([self.check, np.full(room - end, -1, np.int32)])
        base = np.concatenate([self.base, np.zeros(room - end, np.int32)])
        draw, used = np.random.default_rng(end), end + self.radix
        for i in np.argsort(-sizes, kind="stable")[:np.count_nonzero(sizes > 1)]:
            row = symbol[first[i]:first[i] + sizes[i]]
            for start in draw.integers(end, used - self.radix + 1, 12):
                if (check[start + row] < 0).all():
                    break
            else:
                start, used = used, used + self.radix
                if used > len(check):
                    check = np.concatenate([check, np.full(len(check), -1, np.int32)])
                    base = np.concatenate([base, np.zeros(len(base), np.int32)])
            check[start + row] = parent[first[i]]
            base[parent[first[i]]] = start
        single = first[sizes == 1]
        free = end + np.flatnonzero(check[end:] < 0)[:len(single)]
        if len(free) < len(single):
            more = np.arange(len(check), len(check) + len(single) - len(free))
            free = np.concatenate([free, more])
            check = np.concatenate([check, np.full(len(more), -1, np.int32)])
            base = np.concatenate([base, np.zeros(len(more), np.int32)])
        check[free] = parent[single]
        base[parent[single]] = free - symbol[single]
        last = int(np.flatnonzero(check >= 0).max(initial=0)) + 1
        self.base, self.check = base[:last], check[:last]
        return (self.base[parent] + symbol)[place].astype(np.int32)

    def _move(self, states: np.ndarray, symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        to = self.base[states] + symbols
        right = (to > 0) & (to < len(self.check))
        right[right] = self.check[to[right]] == states[right]
        return to, right

    def phrases(self, hashes: np.ndarray, joined: np.ndarray, length: int) -> np.ndarray:
        """The key of the phrase of ``length`` words that starts at each word, or 0.

        ``joined`` tells for each word whether the next one follows it in the same piece.
        """
        out = np.zeros(len(hashes), np.int64)
        if not len(self.alphabet) or not len(hashes):
            return out
        number = np.searchsorted(self.alphabet, hashes)
        number[number == len(self.alphabet)] = 0
        known = self.alphabet[number] == hashes
        at = np.flatnonzero(known)
        states = np.zeros(len(at), np.int32)
        high, low = np.divmod(number, self.radix)
        for step in range(length):
            if step:
                alive = joined[at + step - 1]
                at, states = at[alive], states[alive]
                alive = known[at + step]
                at, states = at[alive], states[alive]
            for symbols in (high, low):
                states, right = self._move(states, symbols[at + step])
                at, states = at[right], states[right]
        out[at] = self.keys[states]
        return out


def _lang_salts(langs: pa.Array) -> np.ndarray:
    """One number per language name."""
    names = langs.dictionary_encode()
    digests = [blake2b(name.encode(), digest_size=8).digest() for name in names.dictionary.to_pylist()]
    return np.frombuffer(b"".join(digests), np.uint64)[names.indices.to_numpy()]


def _pieces(chunk: Chunk, salts: np.ndarray) -> tuple[Words, np.ndarray, np.ndarray]:
    """The chunk's words, their hashes by language, and whether the next word follows in the piece."""
    found = words(chunk, _IN_PIECES)
    hashes = mix(found.hashes ^ np.repeat(salts, np.diff(found.bounds))).view(np.int64)
    joined = np.zeros(len(hashes), bool)
    if len(hashes):
        ends = np.flatnonzero(_ENDS[chunk.data])
        joined[:-1] = np.diff(np.searchsorted(ends, found.starts)) == 0
        joined[found.bounds[1:][found.bounds[1:] > 0] - 1] = False
    return found, hashes, joined


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, word, its hash, count); a null word has the count of all words."""
    for batch in batches:
        salts = _lang_salts(batch["lang"])
        for chunk in chunks(batch["text"]):
            rows = slice(chunk.first_row, chunk.first_row + len(chunk.offsets) - 1)
            found, hashes, _ = _pieces(chunk, salts[rows])
            text, per_text = chunk.data.tobytes(), np.diff(found.bounds)
            _, first, counts = np.unique(hashes, return_index=True, return_counts=True)
            names = [text[a:b].lower().decode() for a, b in zip(found.starts[first], found.ends[first])]
            row = np.repeat(np.arange(len(per_text)), per_text)[first]
            langs = batch["lang"].slice(chunk.first_row, len(per_text))
            yield pa.record_batch([pa.concat_arrays([langs.take(pa.array(row)), langs]),
                                   pa.array(names + [None] * len(per_text), pa.string()),
                                   pa.array(np.concatenate([hashes[first], np.zeros(len(per_text), np.int64)])),
                                   pa.array(np.concatenate([counts, per_text]))], names=["lang", "word", "hash", "a"])


def _count_longer(tries, shard: int, shards: int, length: int):
    """Counts of the phrases one word longer than ``length``, by their first words' key and last word."""

    def run(batches):
        trie, keys, lasts, held = tries.value, [], [], 0

        def result():
            key, last = np.concatenate(keys), np.concatenate(lasts)
            _, first, counts = np.unique(mix(key.view(np.uint64)) + last.view(np.uint64), return_index=True, return_counts=True)
            return pa.record_batch([key[first], last[first], counts], names=["prefix", "hash", "a"])

        for batch in batches:
            salts = _lang_salts(batch["lang"])
            for chunk in chunks(batch["text"]):
                _, hashes, joined = _pieces(chunk, salts[chunk.first_row:chunk.first_row + len(chunk.offsets) - 1])
                start = trie.phrases(hashes, joined, length)
                # The phrase at the next word must be frequent too; other tries know those that this one lacks.
                rest = (start != 0) | (hashes % shards != shard)
                at = np.flatnonzero((start[:-1] != 0) & rest[1:] & joined[:-1]) if len(start) else np.empty(0, np.int64)
                at = at[joined[at + length - 1]] if len(at) else at
                keys.append(start[at])
                lasts.append(hashes[at + length])
                held += len(at)
                if held > HELD:
                    yield result()
                    keys, lasts, held = [], [], 0
        if held:
            yield result()

    return run


def frequent_phrases(documents: DataFrame, least: int = 100, longest: int = 5, trie_phrases: int = TRIE_PHRASES) -> DataFrame:
    """All phrases of up to ``longest`` words that occur at least ``least`` times in a language.

    Returns ``lang``, ``phrase``, ``length``, ``a`` (occurrences, overlaps included) and the keys
    of the phrase and of its first and last words. One row per language has a null phrase: ``a``
    is then the number of all its words.
    """
    spark = documents.sparkSession
    texts = documents.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, word string, hash long, a long")
    found = counted.groupBy("lang", "word", "hash").agg(F.sum("a").alias("a")).filter((F.col("a") >= least) | F.col("word").isNull())
    found = written(found.select("lang", F.col("word").alias("phrase"), F.lit(1).alias("length"), "a", F.xxhash64(F.lit(0), "hash").alias("key"),
                                 F.lit(0).cast("long").alias("prefix"), "hash", F.col("hash").alias("first")))
    single = found.filter("phrase IS NOT NULL").select("hash", F.col("phrase").alias("word"))
    levels = [found]
    for length in range(1, longest):
        known = levels[0].filter("phrase IS NOT NULL")
        for level in levels[1:]:
            known = known.union(level)
        number = known.count()
        shards = -(-number // trie_phrases)
        longer = None
        for shard in range(shards):
            rows = known.filter(F.pmod("first", F.lit(shards)) == shard) if shards > 1 else known
            table = rows.select("key", "prefix", "hash", "length").toArrow()
            trie = Trie(*(table[c].to_numpy() for c in table.column_names))
            part = texts.mapInArrow(_count_longer(spark.sparkContext.broadcast(trie), shard, shards, length), "prefix long, hash long, a long")
            part = written(part.groupBy("prefix", "hash").agg(F.sum("a").alias("a")).filter(F.col("a") >= least))
            longer = part if longer is None else longer.union(part)
        if longer is None or longer.isEmpty():
            break
        before = levels[-1].select("lang", F.col("phrase").alias("before"), F.col("key").alias("prefix"), "first")
        levels.append(written(longer.join(before, "prefix").join(single, "hash").select(
            "lang", F.concat_ws(" ", "before", "word").alias("phrase"), F.lit(length + 1).alias("length"), "a",
            F.xxhash64("prefix", "hash").alias("key"), "prefix", "hash", "first")))
    found = levels[0]
    for level in levels[1:]:
        found = found.union(level)
    return found


#: The result of ``collocations_query`` in SQL.
COLLOCATIONS_SQL = r"""
WITH pieces AS (
    SELECT coalesce(lang, 'und') AS lang, unnest(regexp_split_to_array(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                                                       '[.,;:!?\x0A-\x0D]')) AS piece FROM documents),
split AS (SELECT lang, list_filter(regexp_split_to_array(piece, '[ \t]+'), lambda w: w <> '') AS words FROM pieces),
totals AS (SELECT lang, sum(len(words)) AS n FROM split GROUP BY lang),
starts AS (SELECT lang, words, unnest(range(1, len(words) + 1)) AS i FROM split),
runs AS (SELECT lang, words[i:i + k - 1] AS p FROM starts, range(1, 6) AS r(k) WHERE i + k - 1 <= len(words)),
counts AS (SELECT lang, p, count(*) AS a FROM runs GROUP BY lang, p HAVING count(*) >= 100),
inside AS (SELECT lang, p[:-2] AS p, a FROM counts UNION SELECT lang, p[2:], a FROM counts),
kept AS (SELECT * FROM counts c WHERE len(p) > 1 AND NOT EXISTS (FROM inside i WHERE i.lang = c.lang AND i.p = c.p AND i.a = c.a)),
cuts AS (SELECT lang, p, a, unnest(range(1, len(p))) AS k FROM kept),
scored AS (
    SELECT c.lang, c.p, c.a, k, l.a AS l, r.a AS r, n, (1000::HUGEINT * c.a * n::HUGEINT) // (l.a::HUGEINT * r.a) AS score
    FROM cuts c JOIN counts l ON l.lang = c.lang AND l.p = c.p[:k] JOIN counts r ON r.lang = c.lang AND r.p = c.p[k + 1:] JOIN totals t ON t.lang = c.lang),
lowest AS (SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY lang, p ORDER BY score, k) = 1)
SELECT lang, row_number() OVER (PARTITION BY lang ORDER BY score DESC, a DESC, array_to_string(p, ' ')) AS rank,
       array_to_string(p, ' ') AS phrase, a, l, r, n::BIGINT AS n, score::BIGINT AS score
FROM lowest QUALIFY rank <= 2000
"""


def _part(words_of: Column, start: Column | int, length: Column | int) -> Column:
    return F.array_join(F.slice(words_of, start, length), " ")


def collocations(documents: DataFrame, least: int = 100, longest: int = 5, most: int = 2000) -> DataFrame:
    """Each language's ``most`` phrases that stand out most from their parts.

    A text is cut at ``.,;:!?`` and line ends, and then into words at spaces and tabs; A-Z are
    lower-cased. For a phrase with ``a`` occurrences, cut into parts with ``l`` and ``r``, among
    ``n`` words of its language, the score is 1000 * a * n / (l * r), rounded down; the cut with
    the lowest score counts, the first of several. A phrase that never occurs outside a longer
    frequent one is left out. Equal scores are ranked by ``a``, then by the phrase.

    Null texts count as empty, a null language as ``und``; repeated rows count each time. Other
    columns are ignored. A table without frequent phrases gives no rows.
    """
    found = written(frequent_phrases(documents, least, longest))
    totals = found.filter("phrase IS NULL").select("lang", F.col("a").alias("n"))
    counts = found.filter("phrase IS NOT NULL").select("lang", "phrase", "length", "a")
    longer = counts.filter("length > 1").withColumn("words", F.split("phrase", " "))
    # A phrase inside a longer one with as many occurrences is also inside one that has one word more.
    inside = longer.filter("length > 2").select("lang", "a", F.explode(F.array(
        _part(F.col("words"), 1, F.col("length") - 1), _part(F.col("words"), 2, F.col("length") - 1))).alias("phrase")).distinct()
    kept = longer.join(inside, ["lang", "phrase", "a"], "left_anti")
    cuts = kept.select("lang", "phrase", "a", "words", "length", F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _part(F.col("words"), 1, F.col("k")).alias("left"),
        _part(F.col("words"), F.col("k") + 1, F.col("length") - F.col("k")).alias("right"))
    exact = "decimal(19,0)"
    scored = (cuts.join(counts.select("lang", F.col("phrase").alias("left"), F.col("a").alias("l")), ["lang", "left"])
              .join(counts.select("lang", F.col("phrase").alias("right"), F.col("a").alias("r")), ["lang", "right"]).join(totals, "lang")
              .withColumn("score", F.expr(f"(CAST(1000 * a AS {exact}) * CAST(n AS {exact})) DIV (CAST(l AS {exact}) * CAST(r AS {exact}))")))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order).cast("long"))
            .filter(F.col("rank") <= most).select("lang", "rank", "phrase", "a", "l", "r", "n", "score"))


def collocations_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2,000 most striking phrases of two to five words."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))

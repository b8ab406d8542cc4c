"""URL rules judged by one bit-parallel automaton over all patterns.

Every pattern takes one bit per character, side by side in 64-bit words. Reading one
character of a URL shifts all bits by one, keeps those whose pattern expects that character,
and keeps bits that stand before a wildcard accepting it. After the last character the bits
at pattern ends name the patterns that match. All URLs of an Arrow batch advance together.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

ROWS = 8192
#: A host is what follows the first "://" up to a slash, question mark, hash or the end.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


class UrlRule(NamedTuple):
    """``target`` is ``host/path-prefix`` and covers the host with all its subdomains."""

    target: str
    verdict: str


class UrlPattern(NamedTuple):
    """``*`` stands for characters other than a slash, ``**`` for any characters.

    Patterns read the canonical URL: a dot, the host in lower case, then the path.
    """

    glob: str
    verdict: str


RULES = (
    UrlRule("org/", "allow"),
    UrlRule("example.org/es/", "block"),
    UrlRule("example.org/en/1", "block"),
    UrlRule("com/fr/", "allow"),
    UrlRule("com/de/", "block"),
)
#: Judge URLs that no rule covers: hosts and files that carry no readable text.
PATTERNS = (
    UrlPattern("*casino*/**", "block"),
    UrlPattern("*.porn*/**", "block"),
    UrlPattern("*pills*/**", "block"),
    UrlPattern("*/**.zip", "block"),
    UrlPattern("*/**.exe", "block"),
    UrlPattern("*/**.jpg", "block"),
    UrlPattern("*/**/wp-login*", "block"),
)


class Automaton:
    """Shift-And masks of many glob patterns."""

    def __init__(self, globs: list[str]):
        # Bit 0 of a pattern stands for "nothing read"; bit i for "i characters read".
        letters: list[int | None] = []
        loops: list[str] = []
        self.starts, self.ends = [], []
        for glob in globs:
            self.starts.append(len(letters))
            letters.append(None)
            loops.append("")
            i = 0
            while i < len(glob):
                if glob[i] == "*":
                    loops[-1] = "**" if glob[i:i + 2] == "**" else loops[-1] or "*"
                    i += 1 + (glob[i:i + 2] == "**")
                else:
                    letters.append(ord(glob[i]))
                    loops.append("")
                    i += 1
            self.ends.append(len(letters) - 1)
        self.words = -(-max(1, len(letters)) // 64)
        # Characters that no pattern names share the last row of each table.
        self.alphabet = np.unique([x for x in letters if x is not None] + [ord("/")]).astype(np.uint32)
        self.step = np.zeros((len(self.alphabet) + 1, self.words), np.uint64)
        self.stay = np.zeros_like(self.step)
        for bit, (letter, loop) in enumerate(zip(letters, loops)):
            word, mask = bit // 64, np.uint64(1 << bit % 64)
            if letter is not None:
                self.step[np.searchsorted(self.alphabet, letter), word] |= mask
            if loop:
                self.stay[:, word] |= mask
                if loop == "*":
                    self.stay[np.searchsorted(self.alphabet, ord("/")), word] &= ~mask

    def matches(self, urls: list[str]) -> np.ndarray:
        """A table of URLs by patterns that says which match."""
        order = sorted(range(len(urls)), key=lambda i: -len(urls[i]))
        sizes = np.array([len(urls[i]) for i in order])
        code = np.frombuffer("".join(urls[i] for i in order).encode("utf-32-le", "surrogatepass"), np.uint32)
        found = np.searchsorted(self.alphabet, code)
        known = self.alphabet[np.minimum(found, len(self.alphabet) - 1)] == code
        letter = np.where(known, found, len(self.alphabet))
        first = np.cumsum(sizes) - sizes
        state = np.zeros((len(urls), self.words), np.uint64)
        for bit in self.starts:
            state[:, bit // 64] |= np.uint64(1 << bit % 64)
        for at in range(int(sizes[0]) if len(urls) else 0):
            live = int(np.searchsorted(-sizes, -at, "left"))
            now, symbol = state[:live], letter[first[:live] + at]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = moved & self.step[symbol] | now & self.stay[symbol]
        out = np.empty((len(urls), len(self.ends)), bool)
        for i, bit in enumerate(self.ends):
            out[order, i] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
        return out


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...] = RULES,
               patterns: tuple[UrlPattern, ...] = PATTERNS, otherwise: str = "allow") -> DataFrame:
    """Judge the url of every row of (page_id, url).

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and ``pattern``. The longest
    rule that covers a URL decides (of equally long ones that with the longer host). Without a
    rule the first matching pattern decides, else ``otherwise``. A null URL, or one without
    ``://``, has an empty host and path and gets ``otherwise``. Repeated rows are each judged;
    other columns are ignored.
    """
    ranked = sorted(rules, key=lambda r: (-len(r.target), -len(r.target.partition("/")[0]), r.target))
    automaton = Automaton([f"*.{r.target}**" for r in ranked] + [p.glob for p in patterns])

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for low in range(0, batch.num_rows, ROWS):
                part = batch.slice(low, ROWS)
                urls = ["." + h + p for h, p in zip(part["host"].to_pylist(), part["path"].to_pylist())]
                hits = automaton.matches(urls)
                first = np.where(hits.any(axis=1), hits.argmax(axis=1), hits.shape[1])
                named = [r.target for r in ranked] + [None] * (len(patterns) + 1)
                globs = [None] * len(ranked) + [p.glob for p in patterns] + [None]
                verdicts = [r.verdict for r in ranked] + [p.verdict for p in patterns] + [otherwise]
                columns = [pa.array([x[i] for i in first], pa.string()) for x in (named, verdicts, globs)]
                yield pa.record_batch([*part.columns, *columns], names=[*part.schema.names, "rule", "verdict", "pattern"])

    url = F.coalesce(F.col("url").cast("string"), F.lit(""))
    parts = pages.select(
        "page_id",
        F.translate(F.regexp_extract(url, _PARTS, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz").alias("host"),
        F.regexp_extract(url, _PARTS, 2).alias("path"))
    kind = parts.schema["page_id"].dataType.simpleString()
    return parts.mapInArrow(judge, f"page_id {kind}, host string, path string, rule string, verdict string, pattern string")


#: The same verdicts for URLs that a rule covers, in DuckDB SQL.
URL_RULES_SQL = r"""
WITH parts AS (
  SELECT page_id,
         translate(regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)([^?#]*)', 1),
                   'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
         regexp_extract(coalesce(url, ''), '(?s)^.*?://([^/?#]*)([^?#]*)', 2) AS path
  FROM pages),
rules(rule, rule_host, rule_path) AS (VALUES
  ('org/', 'org', '/'), ('example.org/es/', 'example.org', '/es/'),
  ('example.org/en/1', 'example.org', '/en/1'), ('com/fr/', 'com', '/fr/'), ('com/de/', 'com', '/de/'))
SELECT page_id, host, path,
       (SELECT rule FROM rules
        WHERE ('.' || host) LIKE ('%.' || rule_host) AND starts_with(path, rule_path)
        ORDER BY length(rule) DESC LIMIT 1) AS rule
FROM parts
"""


def judge_urls_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return judge_urls(spark.read.parquet(f"{tables_dir}/pages.parquet"))

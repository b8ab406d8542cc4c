"""Document quality from each text and from what its site usually publishes.

A linear classifier, fitted on labelled documents, judges every text. Its evidence is then
averaged per host and per path section of a host. Hosts shrink towards the corpus average and
sections towards their host, the more so the fewer documents they have (empirical Bayes); the
strength of that pull comes from how much hosts differ. A document's own evidence and the
resulting prior of its section make its final quality.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.components import written
from eventide.llm.words import ALPHANUMERIC, byte_codes, chunks, mix, words

FEATURE_BITS = 18
#: Labelled documents that the classifier is fitted on at most.
TRAINING_ROWS = 12_000
#: Features must separate the classes by so many standard errors; the strongest are kept.
LEAST_SEPARATION, MOST_FEATURES = 4.5, 1500
#: The fit turns so many examples into numbers at a time.
BLOCK_ROWS = 1000
PENALTY = 2.0
#: Documents of at least this quality are kept.
THRESHOLD = 0.5
_MARKS = byte_codes(lambda b: 0x21 <= b <= 0x7E and not chr(b).isalnum())


class Classifier(NamedTuple):
    #: Weight of every feature bucket, mostly 0.
    weights: np.ndarray
    bias: float


def _shares(part: np.ndarray, whole: np.ndarray) -> np.ndarray:
    return (10 * part // np.maximum(whole, 1)).astype(np.uint64)


def features(column: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature buckets of each text.

    They are its words, its runs of punctuation marks, and in tenths the shares of capitals
    among letters, of words equal to the one before, and of words that are new to the text.
    """
    for chunk in chunks(column):
        found, marks = words(chunk, ALPHANUMERIC), words(chunk, _MARKS)
        offsets, count = chunk.offsets, np.diff(found.bounds)
        per_text = lambda flags, bounds: np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])
        capitals = per_text((chunk.data >= 65) & (chunk.data <= 90), offsets)
        small = per_text((chunk.data >= 97) & (chunk.data <= 122), offsets)
        again = np.zeros(len(found.hashes), bool)
        again[1:] = found.hashes[1:] == found.hashes[:-1]
        shapes = np.stack([_shares(capitals, capitals + small), 16 + _shares(per_text(again, found.bounds), count)])
        for i in range(len(offsets) - 1):
            own = np.unique(found.hashes[found.bounds[i]:found.bounds[i + 1]])
            new = 32 + _shares(np.array([len(own)]), count[i:i + 1])
            every = np.concatenate([own, mix(marks.hashes[marks.bounds[i]:marks.bounds[i + 1]], 1),
                                    mix(np.concatenate([shapes[:, i], new]), 2)])
            yield np.unique(every >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)


def fit(examples: list[np.ndarray], good: np.ndarray) -> Classifier:
    """Logistic regression on the features that separate the classes best.

    With one class only, or no examples, every text gets that class's share as evidence.
    """
    size = 1 << FEATURE_BITS
    weights = np.zeros(size)
    n_good, n_bad = int(good.sum()), int((~good).sum())
    if not n_good or not n_bad:
        return Classifier(weights, float(np.log((n_good + 1) / (n_bad + 1))))
    column = np.concatenate(examples)
    row = np.repeat(np.arange(len(examples)), list(map(len, examples)))
    in_good = np.bincount(column[good[row]], minlength=size)
    in_bad = np.bincount(column[~good[row]], minlength=size)
    share = (in_good + in_bad) / len(good)
    error = np.sqrt(np.maximum(share * (1 - share), 1e-9) * (1 / n_good + 1 / n_bad))
    separation = np.where(in_good + in_bad >= 5, np.abs(in_good / n_good - in_bad / n_bad) / error, 0)
    kept = np.argsort(-separation, kind="stable")[:MOST_FEATURES]
    kept = kept[separation[kept] >= LEAST_SEPARATION]
    place = np.full(size, -1)
    place[kept] = np.arange(len(kept))
    x = np.zeros((len(good), len(kept) + 1), bool)
    x[:, -1] = True
    inside = place[column] >= 0
    x[row[inside], place[column[inside]]] = True
    w, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], PENALTY)
    penalty[-1] = 1e-6
    for _ in range(12):  # Newton's method; converges within a few steps
        slope, curve = penalty * w, np.diag(penalty)
        for low in range(0, len(x), BLOCK_ROWS):  # as numbers the whole table would take several hundred MB
            part = x[low:low + BLOCK_ROWS].astype(np.float64)
            p = 1 / (1 + np.exp(-np.clip(part @ w, -30, 30)))
            slope += part.T @ (p - good[low:low + BLOCK_ROWS])
            curve += (part * (p * (1 - p))[:, None]).T @ part
        w -= np.linalg.solve(curve, slope)
    weights[kept] = w[:-1]
    return Classifier(weights, float(w[-1]))


def train(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> Classifier:
    """Fit on at most about ``rows`` labelled documents, drawn by a hash of their id.

    A document is good if its ``quality`` is 1 and its ``toxic`` is not 1. Labels without a
    quality are left out; of several labels for a document the worst counts.
    """
    known = labels.filter("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.min((F.col("quality") == 1) & (F.coalesce("toxic", F.lit(0)) != 1)).alias("good"))
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(11)), F.lit(1_000_000))
    limit = int(1_000_000 * min(1.0, rows / max(1, known.count())))
    sample = documents.filter(drawn < limit).join(known.filter(drawn < limit), "doc_id").select("text", "good")

    def extract(batches):
        for batch in batches:
            yield pa.record_batch([pa.array(list(features(batch["text"])), pa.list_(pa.int32())), batch["good"]], names=["own", "good"])

    found = sample.mapInArrow(extract, "own array<int>, good boolean").toArrow()
    own = [x.values.to_numpy() for x in found["own"]]
    return fit(own, np.array(found["good"].to_pylist(), bool))


def evidence(text: Column, classifier: Classifier) -> Column:
    """Log odds that a text is good, by its own words only, between -15 and 15."""
    weights, bias = classifier.weights.astype(np.float32), classifier.bias

    @F.arrow_udf("double")
    def judge(column: pa.Array) -> pa.Array:
        return pa.array([float(np.clip(weights[own].sum() + bias, -15, 15)) for own in features(column)], pa.float64())

    return judge(text)


def _odds(share: Column) -> Column:
    return F.log(share / (1 - share))


def site_priors(judged: DataFrame) -> DataFrame:
    """(host, section, prior) from (host, section, evidence): log odds against the average.

    Sums per section and host are all that is gathered. Shares stay off 0 and 1 because the
    corpus average, itself smoothed, is part of each.
    """
    chance = 1 / (1 + F.exp(-F.col("evidence")))
    sections = written(judged.groupBy("host", "section").agg(F.count("*").alias("n"), F.sum(chance).alias("good")))
    hosts = written(sections.groupBy("host").agg(F.sum("n").alias("host_n"), F.sum("good").alias("host_good")))
    total = hosts.agg(F.sum("host_n").alias("n"), F.sum("host_good").alias("good"), F.count("*").alias("hosts")).first()
    average = ((total.good or 0) + 1) / ((total.n or 0) + 2)
    # Variance between hosts beyond what chance alone gives (method of moments).
    spread = hosts.agg(F.sum(F.col("host_n") * (F.col("host_good") / F.col("host_n") - average) ** 2)).first()[0] or 0.0
    between = (spread - (total.hosts - 1) * average * (1 - average)) / max(1, total.n or 0)
    strength = float(np.clip(average * (1 - average) / max(between, 1e-9) - 1, 5, 10_000))
    host = (F.col("host_good") + strength * average) / (F.col("host_n") + strength)
    section = (F.col("good") + strength * host) / (F.col("n") + strength)
    named = hosts.withColumnRenamed("host", "name")
    return written(sections.join(named, F.col("host").eqNullSafe(F.col("name")))
                   .select("host", "section", (_odds(section) - _odds(F.lit(average))).alias("prior")))


def _joined(judged: DataFrame, priors: DataFrame) -> DataFrame:
    priors = priors.select(F.struct("host", "section").alias("site"), "prior")
    own = judged.withColumn("site", F.struct("host", "section"))
    return own.join(priors, "site").withColumn("quality", 1 / (1 + F.exp(-F.col("evidence") - F.col("prior"))))


def score_quality(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """(doc_id, host, section, evidence, prior, quality, keep) for every document.

    ``documents`` has doc_id, text, source (the host) and lang (the section of the host's
    paths). Null hosts and sections are groups like any other; null and empty texts are
    judged as texts without words. Repeated rows are each judged; other columns are ignored.
    """
    classifier = train(documents, labels)
    judged = written(documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").alias("host"), F.col("lang").alias("section"),
                                      evidence(F.col("text"), classifier).alias("evidence")))
    return _joined(judged, site_priors(judged)).select(
        "doc_id", "host", "section", "evidence", "prior", "quality", (F.col("quality") >= threshold).alias("keep"))


def keep_good(documents: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of ``documents`` that score_quality keeps, unchanged."""
    # The row stays whole in a column of its own, so that no name can clash.
    judged = documents.select(F.struct("*").alias("row"), F.col("source").alias("host"), F.col("lang").alias("section"),
                              evidence(F.col("text"), train(documents, labels)).alias("evidence"))
    priors = site_priors(judged.select("host", "section", "evidence"))
    return _joined(judged, priors).filter(F.col("quality") >= threshold).select("row.*")


def score_quality_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document."""
    return score_quality(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))

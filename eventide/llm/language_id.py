"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. Three letters in a row are bound to one
vector: the product of the first rotated twice, the second rotated once, and the third. The
sum of these is a text's profile, and the sum over a language's texts is its prototype. A text
has the language whose prototype points most nearly the same way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.words import chunks, mix

DIMENSIONS = 1024
#: Letters a to z have a vector each, others share the rest; 0 stands between words.
SYMBOLS = 64
#: Texts per language that prototypes are made of at most.
TRAINING_ROWS = 3000
UNKNOWN = "und"
#: A text below this cosine to every prototype is in none of the languages.
LEAST_SCORE = 0.05


def _letter_vectors() -> np.ndarray:
    bits = mix(np.arange(SYMBOLS * DIMENSIONS, dtype=np.uint64), salt=5) >> np.uint64(63)
    return (1 - 2 * bits.astype(np.int8)).reshape(SYMBOLS, DIMENSIONS)


_LETTER = _letter_vectors()
_SYMBOL = np.zeros(0, np.uint8)


def _symbols() -> np.ndarray:
    """The symbol of every code point; 0 for what is no letter. Made once per process."""
    global _SYMBOL
    if not len(_SYMBOL):
        table = np.array([chr(c).isalpha() for c in range(0x110000)]) * (27 + np.arange(0x110000) % 37)
        table[97:123] = np.arange(1, 27)
        _SYMBOL = table.astype(np.uint8)
    return _SYMBOL


def profiles(column: pa.Array) -> Iterator[tuple[int, np.ndarray]]:
    """(first row, profiles of the rows from there on); all zero for texts without letters."""
    for chunk in chunks(column):
        offsets = chunk.offsets.tolist()
        data = chunk.data.tobytes()
        # The space ends a text's last word inside its own row.
        texts = [data[a:b].decode("utf-8", "replace").lower() + " " for a, b in zip(offsets, offsets[1:])]
        symbol = _symbols()[np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)]
        row = np.repeat(np.arange(len(texts)), list(map(len, texts)))
        letter = symbol > 0
        # One 0 stays behind each run of letters, and one stands at the start of each text.
        kept = letter.copy()
        kept[1:] |= letter[:-1]
        symbol, row = symbol[kept].astype(np.int64), row[kept]
        starts = np.searchsorted(row, np.unique(row))
        symbol, row = np.insert(symbol, starts, 0), np.insert(row, starts, row[starts] if len(row) else 0)
        gram = (symbol[:-2] * SYMBOLS + symbol[1:-1]) * SYMBOLS + symbol[2:]
        inside = (row[:-2] == row[2:]) & (gram > 0)
        gram, row = gram[inside], row[:-2][inside]
        used = np.flatnonzero(np.bincount(gram, minlength=1)) if len(gram) else np.empty(0, np.int64)
        place = np.zeros(SYMBOLS ** 3, np.int64)
        place[used] = np.arange(len(used))
        out = np.zeros((len(texts), DIMENSIONS), np.float32)
        for low in range(0, len(texts), 256):  # bounds the table of counts
            a, b = np.searchsorted(row, [low, low + 256])
            own = np.unique(place[gram[a:b]])
            if len(own):
                code = used[own]
                bound = (np.roll(_LETTER, 2, axis=1)[code // SYMBOLS ** 2] * np.roll(_LETTER, 1, axis=1)[code // SYMBOLS % SYMBOLS]
                         * _LETTER[code % SYMBOLS]).astype(np.float32)
                n = min(256, len(texts) - low)
                at = (row[a:b] - low) * len(own) + np.searchsorted(own, place[gram[a:b]])
                counts = np.bincount(at, minlength=n * len(own)).reshape(n, len(own)).astype(np.float32)
                out[low:low + n] = counts @ bound
        yield chunk.first_row, out


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=-1, keepdims=True), 1e-9)


def learn_prototypes(labelled: DataFrame, rows: int = TRAINING_ROWS) -> dict[str, np.ndarray]:
    """A unit vector per language of (doc_id, text, lang).

    Uses about ``rows`` texts per language at most, drawn by a hash of their id. Each text
    weighs the same, whatever its length.
    """
    labelled = labelled.filter("lang IS NOT NULL AND text IS NOT NULL")
    sizes = labelled.groupBy("lang").count().collect()
    if not sizes:
        return {}
    share = F.create_map(*[F.lit(x) for r in sizes for x in (r["lang"], int(1_000_000 * min(1.0, rows / r["count"])))])
    drawn = F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit(13)), F.lit(1_000_000))
    sample = labelled.filter(drawn < share[F.col("lang")]).select("text", "lang")

    def bundle(batches):
        total: dict[str, np.ndarray] = {}
        for batch in batches:
            lang = np.array(batch["lang"].to_pylist(), object)
            for first, vectors in profiles(batch["text"]):
                for name in set(own := lang[first:first + len(vectors)]):
                    total[name] = total.get(name, 0) + _unit(vectors)[own == name].sum(axis=0, dtype=np.float64)
        yield pa.record_batch([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.list_(pa.float64()))], names=["lang", "bundle"])

    # The sample is small however large the corpus is, so few tasks bundle it.
    bundles = sample.repartition(16).mapInArrow(bundle, "lang string, bundle array<double>").collect()
    total: dict[str, np.ndarray] = {}
    for row in sorted(bundles):
        total[row.lang] = total.get(row.lang, 0) + np.array(row.bundle)
    return {name: _unit(vector) for name, vector in total.items() if vector.any()}


def language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """Struct of the predicted ``lang`` and its cosine ``score`` from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0.
    """
    names = sorted(prototypes)
    table = np.array([prototypes[name] for name in names], np.float32).reshape(-1, DIMENSIONS)

    @F.arrow_udf("lang string, score double")
    def identify(column: pa.Array) -> pa.Array:
        found, scores = [UNKNOWN] * len(column), np.zeros(len(column))
        for first, vectors in profiles(column) if names else ():
            cosine = _unit(vectors) @ table.T
            best = cosine.argmax(axis=1)
            for i in np.flatnonzero(vectors.any(axis=1)):
                found[first + i] = names[best[i]]
                scores[first + i] = min(1.0, max(0.0, float(cosine[i, best[i]])))
        return pa.StructArray.from_arrays([pa.array(found), pa.array(scores)], ["lang", "score"])

    return identify(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document stays out of training, to measure accuracy on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def identify_languages(documents: DataFrame) -> DataFrame:
    """(doc_id, held_out, lang_pred, score) for every row of (doc_id, text, lang).

    ``lang`` is only learned from, on documents that are not held out. Without any labelled
    text all are ``und``. Repeated rows each get a result; other columns are ignored.
    """
    prototypes = learn_prototypes(documents.filter(~held_out(F.col("doc_id"))))
    found = documents.select(F.col("doc_id").cast("long").alias("doc_id"), language(F.col("text"), prototypes).alias("found"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("found.lang").alias("lang_pred"), "found.score")


def keep_known_languages(documents: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """The rows of ``documents`` whose text is in a language that their labels teach.

    Texts without letters, and texts that resemble no learned language, go. Without any label
    all rows stay, as there is nothing to judge by.
    """
    prototypes = learn_prototypes(documents)
    if not prototypes:
        return documents
    # The row stays whole in a column of its own, so that no name can clash.
    found = documents.select(F.struct("*").alias("row"), language(F.col("text"), prototypes).alias("found"))
    return found.filter((F.col("found.lang") != UNKNOWN) & (F.col("found.score") >= least_score)).select("row.*")


def identify_languages_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document."""
    return identify_languages(spark.read.parquet(f"{tables_dir}/documents.parquet"))

"""Splitting text into words, as a column function and as a SQL table function.

A text such as ``hello#world`` becomes one row per word with its 0-based position and its
length in UTF-16 code units. Splitting follows the JVM's ``String.split``: trailing empty
pieces are dropped, an empty text gives one empty word, and a text made only of
delimiters gives none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.parsing import java_split
from eventide.functions.strings import UTF16_LENGTH_SQL, utf16_length

DELIMITER = "#"

# The same split in SQL, for the table function below.
_PIECES = "split(s, '#', -1)"
_FROM_END = f"array_position(reverse(transform({_PIECES}, p -> p != '')), true)"
JAVA_SPLIT_SQL = (
    f"CASE WHEN s = '' THEN array('') "
    f"WHEN {_FROM_END} = 0 THEN CAST(array() AS ARRAY<STRING>) "
    f"ELSE slice({_PIECES}, 1, size({_PIECES}) - {_FROM_END} + 1) END"
)

# split_words(s): a table function usable as FROM t, LATERAL split_words(t.s).
SPLIT_WORDS_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION split_words(s STRING) "
    "RETURNS TABLE (pos INT, word STRING, length INT) RETURN "
    f"SELECT CAST(pos AS INT), word, {UTF16_LENGTH_SQL.format(s='word')} "
    f"FROM (SELECT posexplode({JAVA_SPLIT_SQL}) AS (pos, word))"
)


def split_words(df: DataFrame, id_col: str, text_col: str,
                delimiter_regex: str = DELIMITER) -> DataFrame:
    """One row per word: ``id_col``, pos, word, length. Rows without words disappear
    (an inner lateral join); the explode runs in the JVM next to the scan."""
    words = df.select(id_col, F.posexplode(java_split(F.col(text_col), delimiter_regex))
                      .alias("pos", "word"))
    return words.select(id_col, F.col("pos").cast("int"), "word",
                        utf16_length(F.col("word")).alias("length"))


def word_length(word: Column) -> Column:
    return utf16_length(word)

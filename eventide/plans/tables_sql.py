"""Table API and SQL jobs: a table function joined laterally, and a keyed aggregate.

Both forms of each job are offered: DataFrame expressions (the table API) and SQL text
over registered views and SQL-bodied functions. Both compile to the same native plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.strings import register_sql_functions
from eventide.functions.text import split_words
from eventide.session import ensure_utc
from eventide.sources.tables import read_table

# The lateral join in SQL; split_words is registered by register_sql_functions.
SPLIT_WORDS_LATERAL_TEXT = """
SELECT t.text_id, w.pos, w.word, w.length
FROM tagged_text t, LATERAL split_words(t.s) w
"""


def split_words_lateral_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of every text with position and UTF-16 length (table API form)."""
    ensure_utc(spark)
    texts = read_table(spark, tables_dir, "tagged_text")
    return split_words(texts, "text_id", "s")


def split_words_lateral_sql(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The same job in SQL with the registered table function."""
    register_sql_functions(spark)
    read_table(spark, tables_dir, "tagged_text").createOrReplaceTempView("tagged_text")
    return spark.sql(SPLIT_WORDS_LATERAL_TEXT)


def keyed_min_max(values: DataFrame, key: str = "key", value: str = "a") -> DataFrame:
    """Lowest and highest non-null value per key (both null when all are null).

    Returns one row per key, the result a table aggregate would emit. Partial aggregation
    before the shuffle absorbs a hot key.
    """
    return values.groupBy(key).agg(F.min(value).alias(f"min_{value}"),
                                   F.max(value).alias(f"max_{value}"))


def keyed_min_max_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    return keyed_min_max(read_table(spark, tables_dir, "keyed_values"))


KEYED_MIN_MAX_SQL = "SELECT key, min(a) AS min_a, max(a) AS max_a FROM keyed_values GROUP BY key"

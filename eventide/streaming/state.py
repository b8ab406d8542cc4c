"""Epoch-versioned state and outputs for ``foreachBatch`` streaming jobs.

A micro-batch ``e`` reads the state written by the latest earlier epoch, writes its outputs
to ``.../epoch=e`` with overwrite, and then writes its own state version ``e``. When a
query restarts and replays epoch ``e``, it starts again from the state of epoch ``e - 1``
and replaces its own earlier outputs, so every row is delivered exactly once even though
``foreachBatch`` itself is at-least-once. All paths live under a folder the caller names
(the cluster's shared checkpoint folder in production).
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from eventide.session import read_if_present


class EpochStore:
    """State tables and scalars of one streaming job, one version per epoch."""

    def __init__(self, root: str):
        self.root = root.rstrip("/")

    def _fs(self, spark: SparkSession):
        jvm = spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.root)
        return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm

    def _epochs(self, spark: SparkSession, name: str) -> list[int]:
        fs, jvm = self._fs(spark)
        base = jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}")
        if not fs.exists(base):
            return []
        out = []
        for status in fs.listStatus(base):
            part = status.getPath().getName()
            if part.startswith("epoch=") and fs.exists(
                    jvm.org.apache.hadoop.fs.Path(f"{status.getPath()}/_DONE")):
                out.append(int(part.split("=", 1)[1]))
        return sorted(out)

    def last_epoch(self, spark: SparkSession, name: str) -> int | None:
        epochs = self._epochs(spark, name)
        return epochs[-1] if epochs else None

    def latest_before(self, spark: SparkSession, name: str, epoch: int) -> int | None:
        earlier = [e for e in self._epochs(spark, name) if e < epoch]
        return earlier[-1] if earlier else None

    def read_table(self, spark: SparkSession, name: str, epoch: int,
                   schema: T.StructType) -> DataFrame:
        """State table as of the latest epoch before ``epoch`` (empty if none)."""
        prev = self.latest_before(spark, name, epoch)
        if prev is None:
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(f"{self.root}/{name}/epoch={prev}")

    def write_table(self, spark: SparkSession, name: str, epoch: int, df: DataFrame) -> None:
        path = f"{self.root}/{name}/epoch={epoch}"
        df.write.mode("overwrite").parquet(path)
        self._mark_done(spark, path)

    def read_value(self, spark: SparkSession, name: str, epoch: int, default=None):
        prev = self.latest_before(spark, name, epoch)
        if prev is None:
            return default
        fs, jvm = self._fs(spark)
        stream = fs.open(jvm.org.apache.hadoop.fs.Path(f"{self.root}/{name}/epoch={prev}/value"))
        try:
            data = jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()
        return json.loads(data)

    def write_value(self, spark: SparkSession, name: str, epoch: int, value) -> None:
        fs, jvm = self._fs(spark)
        path = f"{self.root}/{name}/epoch={epoch}"
        out = fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/value"), True)
        try:
            out.write(bytearray(json.dumps(value).encode("utf-8")))
        finally:
            out.close()
        self._mark_done(spark, path)

    def _mark_done(self, spark: SparkSession, path: str) -> None:
        fs, jvm = self._fs(spark)
        fs.create(jvm.org.apache.hadoop.fs.Path(f"{path}/_DONE"), True).close()


def write_epoch_output(df: DataFrame, root: str, epoch: int) -> None:
    """Replace this epoch's output rows (a replayed epoch overwrites, never appends)."""
    df.write.mode("overwrite").parquet(f"{root.rstrip('/')}/epoch={epoch}")


def read_epoch_outputs(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All epochs' rows of one output, without the epoch column."""
    full = T.StructType([*schema.fields, T.StructField("epoch", T.LongType())])
    return read_if_present(spark, root, full).drop("epoch")

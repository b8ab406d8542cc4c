"""Spark session set-up shared by jobs, tests and the command line.

Event-time jobs compare instants, so the session clock is pinned to UTC. Adaptive query
execution stays on so shuffle partition counts and skewed joins are re-planned at run time.
"""

from __future__ import annotations

import os
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

KEYED_STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Stateful streaming processors keep their state in RocksDB so it can spill to disk.
    "spark.sql.streaming.stateStore.providerClass": KEYED_STATE_PROVIDER,
}


def build_session(master: str | None = None, app_name: str = "eventide",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session configured for event-time work.

    On a cluster, leave ``master`` unset so spark-submit decides, and size
    ``shuffle_partitions`` to the data (roughly input bytes / 128 MB).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(DEFAULT_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra_conf or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    # Session-level settings also apply when the session already existed.
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def ensure_utc(spark: SparkSession) -> None:
    """Jobs interpret epoch numbers as UTC instants; make sure the session agrees."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def ensure_keyed_state(spark: SparkSession) -> None:
    """Stateful processors need a state store that keeps several states per key."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", KEYED_STATE_PROVIDER)


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    A cluster names it in ``spark.checkpoint.dir``; that setting is always respected. Only
    when it is unset and Spark runs in local mode (local runs and tests) is a fresh folder
    under the system temp directory chosen and recorded in the session; on a cluster an
    unset folder is an error, since a machine-local folder would not survive a lost node.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        import tempfile

        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for this cluster")

        root = tempfile.mkdtemp(prefix="eventide-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def read_if_present(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """A Parquet table, or no rows where nothing was written yet, on any store."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A new, unique path below the checkpoint root for one run's tables."""
    root = checkpoint_root(spark).rstrip("/")
    return "/".join([root, *parts, uuid.uuid4().hex])


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether a path is one file and not a folder, on any store that Spark reads."""
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isFile()


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so local tools (DuckDB, file sinks) can open the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)

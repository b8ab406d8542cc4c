"""Shared fixtures: one local Spark session and the folder of test tables.

The tables folder (holding sf0.001, sf0.01 and sf0.1) comes from the TEST_DATA_DIR
environment variable.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
import pandas as pd
import pytest

from eventide.session import build_session

TABLES = ["sensor_readings", "behavior_lines", "keytime_lines", "login_events",
          "gate_commands", "tagged_text", "keyed_values", "temperatures"]


@pytest.fixture(scope="session")
def spark():
    ckpt = tempfile.mkdtemp(prefix="eventide-test-ckpt-")
    session = build_session("local[4]", "eventide-tests", shuffle_partitions=4,
                            extra_conf={"spark.checkpoint.dir": ckpt})
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def small_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def duck(small_dir):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{small_dir}/{t}.parquet'")
    return con


def normalize(df: pd.DataFrame, columns: list[str]) -> pd.DataFrame:
    out = df[columns].copy()
    for c in columns:
        if str(out[c].dtype).startswith("datetime"):
            out[c] = out[c].astype("datetime64[us]").astype("int64")
    return out.sort_values(columns, na_position="first").reset_index(drop=True)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame) -> None:
    """Equal as multisets of rows (order ignored, doubles compared exactly)."""
    cols = list(actual.columns)
    assert list(expected.columns)[:len(cols)] == cols or set(cols) <= set(expected.columns)
    a, b = normalize(actual, cols), normalize(expected, cols)
    assert len(a) == len(b), f"{len(a)} rows vs {len(b)} expected"
    merged = a.merge(b, how="outer", on=cols, indicator=True)
    bad = merged[merged["_merge"] != "both"]
    assert bad.empty, bad.head(20).to_string()

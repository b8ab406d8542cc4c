"""Line sources, the file job, console output and the bulk writers."""

from __future__ import annotations

import glob
import json
import os
import tempfile

import pandas as pd

from eventide.operators.windows import window_apply
from eventide.plans import hot_items
from eventide.sinks.console import show
from eventide.sources.inline import from_rows
from eventide.sources.text import read_lines


def test_file_job_reads_lines_and_writes_reports(spark):
    folder = tempfile.mkdtemp(prefix="eventide-file-job-")
    log = os.path.join(folder, "behavior.csv")
    with open(log, "w") as f:
        # Made-up log lines, one malformed.
        f.write("1,7,1,pv,0\n2,7,1,pv,10\n3,3,1,pv,20\n4,9,1,buy,30\nnot a line\n")
    ranked = hot_items.hot_items_file_job(spark, log, os.path.join(folder, "reports"))
    rows = ranked.where("rank = 1").collect()
    assert len(rows) == 12 and {r.item_id for r in rows} == {7}
    reports = "".join(open(p).read() for p in glob.glob(os.path.join(folder, "reports", "*.txt")))
    assert reports.count("Window end:") == 12 and "item 3, views 1" in reports
    assert read_lines(spark, log).count() == 5


def test_inline_rows_and_console(spark, capsys):
    df = from_rows(spark, [("Sensor2", 5000), ("Sensor7", 10000)],
                   "sensor_id string, duration_ms long")
    show(df)
    assert "Sensor7" in capsys.readouterr().out


def test_window_apply_sees_whole_windows(spark):
    import datetime as dt

    base = dt.datetime(2024, 5, 6, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([("s", base + dt.timedelta(seconds=s), float(s)) for s in (1, 2, 7)],
                               "id string, ts timestamp, v double")

    def spread(pdf: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"id": [pdf["id"].iloc[0]], "window_end": [pdf["window_end"].iloc[0]],
                             "spread": [pdf["v"].max() - pdf["v"].min()]})

    got = window_apply(df, ["id"], "ts", "5 seconds", spread,
                       "id string, window_end timestamp, spread double").collect()
    assert sorted(r.spread for r in got) == [0.0, 1.0]

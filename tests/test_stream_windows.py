"""Stream windows equal the batch jobs for any split into files, also across a restart."""

from __future__ import annotations

import math
import os
import random
import tempfile
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feeds import utc
from pulsegrid.functions.rates import byte_total
from pulsegrid.operators.sessions import sessions
from pulsegrid.plans.ingest import parse_cpu_lines
from pulsegrid.plans.stats import count_windows, window_stats
from pulsegrid.streaming import windows

TRAFFIC = "seq long, arrival_time timestamp, event_time timestamp, channel string, bytes long"
CPU = "seq long, arrival_time timestamp, event_time timestamp, host string, cpu string, usage double"
LINES = "seq long, arrival_time timestamp, line string"
START = 1_772_377_200  # a whole hour


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="pulsegrid-windows-")


def traffic(n=160, seed=5):
    """Made-up samples: late, missing and repeated event times, null, negative and huge byte counts."""
    rng = random.Random(seed)
    rows = []
    for k in range(n):
        t = START + 3 * k - rng.choice([0, 0, 0, 20, 70, 130, 400]) + rng.choice([0, 0.25])
        rows.append((k, utc(START + 3 * k), None if k % 31 == 7 else utc(t), rng.choice(["a", "a", "b", "C"]), rng.choice([1, 500, None, -3, 2**63 - 1])))
    return rows


def land(spark, folder, rows, schema, files):
    """One parquet file after the other, so that they arrive in order."""
    size = math.ceil(len(rows) / files)
    for k in range(0, len(rows), size):
        spark.createDataFrame(rows[k : k + size], schema).coalesce(1).write.mode("append").parquet(folder)
        time.sleep(0.01)


def wait_until(condition, seconds=60):
    end = time.monotonic() + seconds
    while not condition():
        assert time.monotonic() < end
        time.sleep(0.1)


def content(frame, *columns):
    return Counter(tuple("nan" if isinstance(v, float) and math.isnan(v) else round(v, 9) if isinstance(v, float) else v for v in r) for r in frame.select(*columns).collect())


def test_sessions_are_written_once_after_they_close(spark, scratch):
    rows = traffic()
    last = [(len(rows), utc(START + 9000), utc(START + 9000), "closes the others", 1)]
    paths = [os.path.join(scratch, x) for x in ("in", "out", "checkpoint")]
    for part in (rows[:70], rows[70:] + last):
        land(spark, paths[0], part, TRAFFIC, 4)
        windows.start_traffic_sessions(spark, *paths, gap="20 seconds", delay="10 minutes", available_now=True, max_files_per_trigger=1).awaitTermination()
    expected = sessions(spark.createDataFrame(rows, TRAFFIC), ["channel"], "event_time", 20, {"bytes": "bytes"})
    assert expected.count() > 5
    assert content(spark.read.parquet(paths[1]), *expected.columns) == content(expected, *expected.columns)


@pytest.mark.parametrize("files", [1, 3])
def test_count_windows_carry_unfinished_rows(spark, scratch, files):
    rows = traffic(83)
    paths = [os.path.join(scratch, x) for x in ("in", "out", "checkpoint")]
    for part in (rows[:4], rows[4:50], rows[50:]):
        land(spark, paths[0], part, TRAFFIC, files)
        windows.start_traffic_count_windows(spark, *paths, available_now=True, max_files_per_trigger=1).awaitTermination()
    expected = count_windows(spark.createDataFrame(rows, TRAFFIC), "channel", 5, bytes=byte_total("bytes"))
    assert content(spark.read.parquet(paths[1]), *expected.columns) == content(expected, *expected.columns)


def test_count_window_means(spark, scratch):
    rng = random.Random(1)
    rows = [(k, utc(k), utc(k), rng.choice("ab"), "cpu0", rng.choice([None, math.nan, 5.5, 91.0, 20.0])) for k in range(90)]
    paths = [os.path.join(scratch, x) for x in ("in", "out", "checkpoint")]
    land(spark, paths[0], rows, CPU, 4)
    windows.start_cpu_count_window_means(spark, *paths, n=4, available_now=True, max_files_per_trigger=1).awaitTermination()
    expected = count_windows(spark.createDataFrame(rows, CPU).where("usage is not null"), "host", 4, mean_usage=F.avg("usage"))
    assert content(spark.read.parquet(paths[1]), *expected.columns) == content(expected, *expected.columns)


def test_last_minutes_close_on_idle_input(spark, scratch):
    rng = random.Random(2)
    usage = ["12.5", "99", "NaN", "broken", "7e1"]  # made up, one of them malformed
    rows = [(k, utc(START + 4 * k), f"1 {rng.choice(['x', 'y', 'z'])} cpu0 {rng.choice(usage)}") for k in range(100)]
    paths = [os.path.join(scratch, x) for x in ("in", "out", "checkpoint")]
    land(spark, paths[0], rows[:52], LINES, 5)
    query = windows.start_cpu_minute_means(spark, *paths, idle_seconds=1, max_files_per_trigger=2)
    wait_until(lambda: query.lastProgress and query.lastProgress["batchId"] >= 1)
    query.stop()
    time.sleep(1.5)  # timers run out while the job is down; what landed meanwhile still counts
    land(spark, paths[0], rows[52:], LINES, 5)
    query = windows.start_cpu_minute_means(spark, *paths, idle_seconds=1, max_files_per_trigger=2)
    wait_until(lambda: query.lastProgress and query.lastProgress["eventTime"].get("watermark", "") >= "2026-03-01T15:06:36")
    query.stop()  # all input is read, and the last minute still open
    windows.finish(windows.start_cpu_minute_means(spark, *paths, idle_seconds=1), 60)
    expected = window_stats(parse_cpu_lines(spark.createDataFrame(rows, LINES)), "host", "arrival_time", 60, mean_usage=F.avg("usage"), samples=F.count("usage"))
    assert content(spark.read.parquet(paths[1]), *expected.columns) == content(expected, *expected.columns)
    windows.finish(windows.start_cpu_minute_means(spark, *paths, idle_seconds=1), 60)
    assert spark.read.parquet(paths[1]).count() == expected.count()


def test_hosts_of_a_minute_share_few_groups_and_wait_for_the_next_run(spark, scratch):
    usage = ["1.5", "NaN", "7"]
    rows = [(k, utc(START + 60 * (k // 400)), f"1 host{k % 200} cpu0 {usage[k % 200 % 3]}") for k in range(1200)]
    paths = [os.path.join(scratch, x) for x in ("in", "out", "checkpoint")]
    for part in (rows[:500], rows[500:], []):
        if part:
            land(spark, paths[0], part, LINES, 2)
        query = windows.start_cpu_minute_means(spark, *paths, idle_seconds=1, close_idle=not part)
        windows.finish(query, 60, close=not part)
        assert max(s["numRowsTotal"] for p in query.recentProgress for s in p["stateOperators"]) <= 3 * windows.HOST_GROUPS
    expected = window_stats(parse_cpu_lines(spark.createDataFrame(rows, LINES)), "host", "arrival_time", 60, mean_usage=F.avg("usage"), samples=F.count("usage"))
    assert expected.count() == 600
    assert content(spark.read.parquet(paths[1]), *expected.columns) == content(expected, *expected.columns)

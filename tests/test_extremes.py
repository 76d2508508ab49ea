"""Extreme but valid values neither stop a job nor vanish. All lines are made up for the tests."""

import pytest
from pyspark.sql import functions as F

from feeds import lines_df, utc
from pulsegrid.functions.rates import byte_total
from pulsegrid.operators.replay import with_replay_watermark
from pulsegrid.operators.sessions import sessions
from pulsegrid.operators.windows import sliding_sums
from pulsegrid.plans.backtest import traffic_backtest
from pulsegrid.plans.ingest import classify_cpu_lines


def test_extreme_epochs(spark):
    epochs = ["-9223372036854775808", "9223372036854", "9100000000000", "-9223372036854", "9223372036855", "7"]
    rows = classify_cpu_lines(lines_df(spark, [f"{e} h cpu0 1.0" for e in epochs])).select("line", "good", F.unix_seconds("event_time").alias("s")).collect()
    assert {r.line.split(" ")[0]: r.s for r in rows} == {e: int(e) if abs(int(e)) <= 9223372036854 else None for e in epochs}
    assert all(r.good for r in rows)


def test_byte_totals_beyond_64_bits_saturate(spark):
    rows = [("a", 2**63 - 1), ("a", 5), ("b", 3), ("b", None), ("c", None), ("d", -(2**63)), ("d", -1)]
    found = spark.createDataFrame(rows, "k string, bytes long").groupBy("k").agg(byte_total("bytes").alias("n")).collect()
    assert {r.k: r.n for r in found} == {"a": 2**63 - 1, "b": 3, "c": 0, "d": -(2**63)}


LARGEST = 2**63 - 1


@pytest.fixture(scope="module")
def huge(spark):
    """Two reports in one minute whose sum is beyond 64 bits, then rows that close their window."""
    rows = [(1, 0, "a", LARGEST), (2, 5, "a", 5), (3, 6, "b", None), (4, 500, "a", LARGEST), (5, 1, "a", LARGEST), (6, 900, "c", 1)]
    data = [(seq, utc(seq), utc(t), channel, n) for seq, t, channel, n in rows]
    return spark.createDataFrame(data, "seq long, arrival_time timestamp, event_time timestamp, channel string, bytes long")


def test_sliding_and_session_sums_saturate(huge):
    sums = sliding_sums(huge, ["channel"], "event_time", 60, 30, {"bytes": "bytes"}).where("window_start = timestamp_seconds(0)")
    assert {r.channel: r.bytes for r in sums.collect()} == {"a": LARGEST, "b": None}
    found = sessions(huge, ["channel"], "event_time", 60, {"bytes": "bytes"}).collect()
    assert sorted((r.channel, r.bytes) for r in found) == [("a", LARGEST), ("a", LARGEST), ("b", 0), ("c", 1)]


def test_backtest_sums_saturate(spark, huge):
    rule = [(1, "r", "traffic", "mbps", ">", 1.0, 60, None, 60, None)]
    schema = "rule_id long, name string, feed string, statistic string, comparison string, threshold double, window_seconds long, slide_seconds long, delay_seconds long, rate_seconds long"
    found = traffic_backtest(huge, spark.createDataFrame(rule, schema)).collect()
    assert {(r.channel, r.window_start.timestamp()): r.bytes for r in found} == {("a", 0): LARGEST, ("a", 480): LARGEST}


def test_negative_delays_are_refused(spark, huge):
    with pytest.raises(ValueError, match="negative"):
        with_replay_watermark(huge, -60)

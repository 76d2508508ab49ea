"""The keyed table against a dictionary, and the tables, merges and text files that jobs write."""

from __future__ import annotations

import os
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from feeds import utc
from pulsegrid.plans import alerts, tables
from pulsegrid.plans.ingest import  parse_cpu_lines
from pulsegrid.streaming import jobs, logs, merges

SCHEMA = "k long, v long, w string"


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="pulsegrid-tables-")


def content(table):
    rows = table.read().collect()
    assert len({r.k for r in rows}) == len(rows)
    return {r.k: (r.v, r.w) for r in rows}


def test_history_and_backfill_leave_one_copy(spark, folder):
    row = lambda day, n: ("a", utc(day * 86400 + 60), utc(day * 86400 + 120), n, n, 0.5)
    history = tables.history_table(spark, f"{folder}/history")
    frame = lambda rows: spark.createDataFrame(rows, history.schema)
    for rows in ([row(1, 1), row(2, 1)], [row(2, 7)], [row(2, 7)]):
        history.replace(frame(rows))
    assert {tuple(r) for r in history.read().collect()} == {tuple(r) for r in frame([row(1, 1), row(2, 7)]).collect()}
    assert sorted(history.version()["buckets"]) == ["1970-01-02", "1970-01-03"]
    backfill = tables.backfill_table(spark, f"{folder}/backfill")
    for rows in ([row(1, 1), row(2, 1)], [row(2, 7)], [row(2, 7)]):
        backfill.replace(frame(rows).drop("rows"), everything=True)
    assert [r.bytes for r in backfill.read().collect()] == [7]


def log_lines():
    """Made-up log lines with carriage returns, a malformed one and repeats."""
    return ["1 h cpu0 95.5\r", "1 h cpu1 7\rx", "2 h cpu0 95.5", "2 h cpu0 95.5", "", "3 g cpu0 1e2"]


def test_alert_lines_are_written_once(spark, folder):
    lines = spark.createDataFrame([(k, utc(k), x) for k, x in enumerate(log_lines())], "seq long, arrival_time timestamp, line string")
    found = alerts.alert_text(alerts.high_usage(parse_cpu_lines(lines)), "host", "cpu", "usage")
    expected = ["(g,cpu0,100.0)", *["(h,cpu0,95.5)"] * 3]
    for _ in range(2):
        tables.write_alert_lines(found, f"{folder}/text")
        assert sorted(r.value for r in spark.read.text(f"{folder}/text").collect()) == expected
    lines.write.parquet(f"{folder}/in")
    for _ in range(2):
        jobs.start_cpu_alert_lines(spark, f"{folder}/in", f"{folder}/stream", f"{folder}/c", available_now=True).awaitTermination()
    assert sorted(r.value for r in spark.read.text(f"{folder}/stream").collect()) == expected


def test_log_files_are_read_once_each(spark, folder):
    os.mkdir(f"{folder}/logs")
    for name in ("a.log", "b.log"):
        with open(f"{folder}/logs/{name}", "w", encoding="utf-8", newline="") as f:
            f.write("".join(line + "\n" for line in log_lines()))
        for query in logs.start_log_ingest(spark, f"{folder}/logs", f"{folder}/typed", f"{folder}/bad", f"{folder}/c", available_now=True):
            query.awaitTermination()
    typed = sorted((r.event_time.timestamp(), r.host, r.cpu, r.usage) for r in spark.read.parquet(f"{folder}/typed").collect())
    assert typed == sorted([(1, "h", "cpu0", 95.5), (2, "h", "cpu0", 95.5), (2, "h", "cpu0", 95.5), (3, "g", "cpu0", 100.0)] * 2)
    bad = sorted((r.file, r.line, r.reason) for r in spark.read.parquet(f"{folder}/bad").collect())
    assert bad == sorted((f, line, why) for f in ("a.log", "b.log") for line, why in (("", "empty"), ("1 h cpu1 7\rx", "bad_usage")))
    assert logs.log_samples(logs.read_log_lines(spark, f"{folder}/logs")).count() == 8

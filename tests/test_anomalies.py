"""Sustained heat, bandwidth drops, alert accuracy and threshold tuning against plain Python."""

import math
import os
import unicodedata
from collections import Counter, defaultdict
from statistics import median

import pytest

from pulsegrid.plans import anomalies, backtest, monitoring


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="module")
def traffic(spark, folder):
    return spark.read.parquet(f"{folder}/traffic_samples.parquet").orderBy("seq").collect()


def test_sustained_hot_cores(spark, folder):
    cores, want = defaultdict(list), set()
    for r in monitoring.cpu_core_minutes(spark, folder).orderBy("minute_start").collect():
        cores[r.host, r.cpu].append((r.minute_start.timestamp(), r.usage))
    for core, reports in cores.items():
        run = []
        for at, usage in [*reports, (None, 0.0)]:
            if usage > 90:
                run.append((at, usage))
            else:
                if len(run) >= 3:
                    want.add((*core, run[0][0], run[-1][0] + 60, len(run), max(u for _, u in run)))
                run = []
    got = anomalies.cpu_sustained_hot_cores(spark, folder).collect()
    assert {(r.host, r.cpu, r.hot_from.timestamp(), r.hot_until.timestamp(), r.reports, r.peak_usage) for r in got} == want
    assert len(got) == len(want)


def test_runs_skip_gaps_and_end_at_nan(spark):
    usage = {0: 95.0, 1: 91.0, 7: 250.0, 8: float("nan"), 9: 99.0, 10: 99.0, 11: 90.0, 12: 91.0}
    rows = [("h", "cpu0", k * 60, u) for k, u in usage.items()]
    reports = spark.createDataFrame(rows, "host string, cpu string, s long, usage double").selectExpr("host", "cpu", "timestamp_seconds(s) minute_start", "usage")
    assert [(r.hot_from.timestamp(), r.hot_until.timestamp(), r.reports, r.peak_usage) for r in anomalies.sustained_runs(reports).collect()] == [(0, 480, 3, 250.0)]


def drops(rows):
    totals, closed = defaultdict(Counter), max(r.arrival_time.timestamp() for r in rows)
    for r in rows:
        if r.event_time is not None:
            totals[unicodedata.normalize("NFC", r.channel).lower()][int(r.event_time.timestamp() // 300)] += r.bytes or 0
    found = {}
    for domain, total in totals.items():
        for k in range(min(total), int(closed // 300)):
            usual = median(total[j] for j in range(k - 12, k))
            if usual > 0 and total[k] < usual / 2:
                found[domain, k * 300] = (total[k] * 8 / 300 / 1024 / 1024, usual * 8 / 300 / 1024 / 1024)
    return found


def test_bandwidth_drops(spark, folder, traffic):
    got = anomalies.domain_bandwidth_drops(spark, folder).collect()
    want = drops(traffic)
    assert len(got) == len(want)
    assert {(r.domain, r.window_start.timestamp()): (r.mbps, r.usual_mbps) for r in got} == {k: pytest.approx(v) for k, v in want.items()}


def test_outage_negative_and_huge_totals(spark):
    big = 2**63 - 1
    rows = [(0, "A.example", 300 * k, 300 * k, big) for k in range(12) for _ in range(2)] + [(0, "a.example", 300 * 12, 300 * 12, -5), (0, "b", None, 300 * 40, 1), (0, "c", 300, 300, None)]
    samples = spark.createDataFrame(rows, "seq long, channel string, e long, a long, bytes long").selectExpr("seq", "channel", "timestamp_seconds(e) event_time", "timestamp_seconds(a) arrival_time", "bytes")
    got = anomalies.bandwidth_drops(samples).collect()
    want = drops(samples.collect())
    assert {(r.domain, r.window_start.timestamp()): (r.mbps, r.usual_mbps) for r in got} == {k: pytest.approx(v) for k, v in want.items()}
    assert len(got) == 7  # after that, over half of the hour before is silent and the usual level is 0


def test_alert_accuracy(spark, folder, traffic):
    sums = {way: {} for way in ("arrival", "event", "complete")}

    def add(way, channel, time, n):
        key = (channel, time.timestamp() // 60 * 60)
        sums[way][key] = sums[way].get(key, 0) + (n or 0)

    greatest = None
    for r in traffic:
        add("arrival", r.channel, r.arrival_time, r.bytes)
        if r.event_time is not None:
            t = r.event_time.timestamp()
            add("complete", r.channel, r.event_time, r.bytes)
            if greatest is None or greatest - 60 < t // 60 * 60 + 60:
                add("event", r.channel, r.event_time, r.bytes)
            greatest = t if greatest is None else max(greatest, t)
    want = {}
    for key in set().union(*sums.values()):
        rates = [sums[way][key] * 8 / 60 / 1024 / 1024 if key in sums[way] else None for way in sums]
        alerts = [rate is not None and rate < 100 for rate in rates]
        if key[1] + 60 <= greatest - 60 and len(set(alerts)) > 1:
            want[key] = (*rates, *alerts)
    got = {(r.channel, r.window_start.timestamp()): tuple(r)[2:] for r in anomalies.bandwidth_alert_accuracy(spark, folder).collect()}
    assert want and got == want


def test_tuned_thresholds(spark, folder):
    rules = spark.read.parquet(f"{folder}/alert_rules.parquet")
    cpu, traffic = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("cpu_samples", "traffic_samples"))
    values = backtest.cpu_rule_values(cpu, rules).select("rule_id", "value").union(backtest.traffic_rule_values(traffic, rules).select("rule_id", "mbps"))
    by_rule = defaultdict(list)
    for r in values.collect():
        if not math.isnan(r.value):
            by_rule[r.rule_id].append(r.value)
    alerts = {r.rule_id: r.alerts for r in backtest.rule_backtest_summary(spark, folder).collect()}
    got = {r.rule_id: tuple(r)[1:] for r in backtest.rule_threshold_tuning(spark, folder).collect()}
    want = {}
    for rule in rules.collect():
        ordered = sorted(by_rule[rule.rule_id], reverse=rule.comparison == ">")
        want[rule.rule_id] = (len(ordered), alerts[rule.rule_id], pytest.approx(ordered[len(ordered) // 100]) if ordered else None)
    assert got == want

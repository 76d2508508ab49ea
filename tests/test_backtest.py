"""Rule backtests against a row-by-row replay of every rule."""

from __future__ import annotations

import os
import random
import statistics

import pytest

from brute import replay
from feeds import utc
from pulsegrid.plans import backtest
from pulsegrid.plans.backtest import cpu_backtest, traffic_backtest

RULE_SCHEMA = (
    "rule_id bigint, name string, feed string, statistic string, comparison string, threshold double, "
    "window_seconds bigint, slide_seconds bigint, delay_seconds bigint, rate_seconds bigint"
)
RULES = [
    (1, "mean above 50 per minute", "cpu", "mean", ">", 50.0, 60, None, 60, None),
    (2, "median above 50, 2 min every 30 s", "cpu", "median", ">", 50.0, 120, 30, 30, None),
    (3, "peak below 20", "cpu", "max", "<", 20.0, 60, None, 0, None),
    (4, "bandwidth below 1e-4 Mbps per minute", "traffic", "mbps", "<", 1e-4, 60, None, 60, None),
    (5, "bandwidth above 1e-5, 2 min every 60 s, rate 60", "traffic", "mbps", ">", 1e-5, 120, 60, 30, 60),
]


def _feed(seed, n=300):
    rnd = random.Random(seed)
    rows, t = [], 5000
    for i in range(n):
        t += rnd.randint(0, 3)
        lag = rnd.choice([0, 0, 0, 5, 40, 90, 300])
        event = None if rnd.random() < 0.03 else t - lag
        rows.append((i * 2, rnd.choice(["h1", "h2", "hot", "hot"]), event, rnd.choice([None, 5.0, 15.0, 55.0, 95.0])))
    return rows


def _brute(rows, rule):
    _, _, _, stat, cmp, threshold, size, slide, delay, rate = rule[:10]
    slide = slide or size
    rate = rate or size
    counted, fired, _ = replay(rows, size, slide, delay)
    out = {}
    for (key, start) in fired:
        values = [v for v in counted[(key, start)] if v is not None]
        if stat == "mbps":
            value = sum(values) * 8.0 / rate / 1024.0 / 1024.0
        elif not values:
            continue
        else:
            value = {"mean": statistics.fmean, "median": statistics.median, "max": max}[stat](values)
        if (value > threshold) if cmp == ">" else (value < threshold):
            out[(rule[0], key, start)] = value
    return out


def test_cpu_rules_match_replay(spark):
    rows = _feed(1)
    samples = spark.createDataFrame(
        [(s, utc(s), None if e is None else utc(e), k, "cpu0", v) for s, k, e, v in rows],
        "seq bigint, arrival_time timestamp, event_time timestamp, host string, cpu string, usage double",
    )
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    got = {(r.rule_id, r.host, int(r.window_start.timestamp())): r.value for r in cpu_backtest(samples, rules).collect()}
    expected = {}
    for rule in RULES[:3]:
        expected.update(_brute(rows, rule))
    assert got.keys() == expected.keys()
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-12)


def test_traffic_rules_match_replay(spark):
    rows = [(s, k, e, None if v is None else int(v)) for s, k, e, v in _feed(2)]
    samples = spark.createDataFrame(
        [(s, utc(s), None if e is None else utc(e), k, b) for s, k, e, b in rows],
        "seq bigint, arrival_time timestamp, event_time timestamp, channel string, bytes bigint",
    )
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    got = {(r.rule_id, r.channel, int(r.window_start.timestamp())): r.mbps for r in traffic_backtest(samples, rules).collect()}
    expected = {}
    for rule in RULES[3:]:
        expected.update(_brute(rows, rule))
    assert got == pytest.approx(expected, rel=1e-12)


def test_rule_alerts_written_by_rule(spark, tmp_path):
    from pulsegrid.plans.backtest import write_rule_alerts

    rows = _feed(7)
    samples = spark.createDataFrame(
        [(s, utc(s), None if e is None else utc(e), k, "cpu0", v) for s, k, e, v in rows],
        "seq bigint, arrival_time timestamp, event_time timestamp, host string, cpu string, usage double",
    )
    alerts = cpu_backtest(samples, spark.createDataFrame(RULES, RULE_SCHEMA))
    path = str(tmp_path / "alerts")
    write_rule_alerts(alerts, path)
    back = spark.read.parquet(path)
    assert back.count() == alerts.count()
    assert {r.rule_id for r in back.select("rule_id").distinct().collect()} == {r.rule_id for r in alerts.select("rule_id").distinct().collect()}
    assert all(name.startswith("rule_id=") for name in os.listdir(path) if not name.startswith(("_", ".")))


def test_a_catalogue_too_large_to_broadcast_gives_the_same(spark, monkeypatch):
    rows = [(seq, utc(seq), None if t is None else utc(t), host, "cpu0", usage) for seq, host, t, usage in _feed(8)]
    samples = spark.createDataFrame(rows, "seq bigint, arrival_time timestamp, event_time timestamp, host string, cpu string, usage double")
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    expected = {tuple(r) for r in cpu_backtest(samples, rules).collect()}
    monkeypatch.setattr(backtest, "MAX_BROADCAST_RULES", 0)
    assert {tuple(r) for r in cpu_backtest(samples, rules).collect()} == expected != set()


def _small_tasks(monkeypatch):
    for name, size in (("ROWS_PER_TASK", 20), ("COPIES_PER_TASK", 25), ("WINDOWS_PER_BLOCK", 3)):
        monkeypatch.setattr(backtest, name, size)


def test_traffic_windows_are_dealt_to_more_tasks_as_the_feed_grows(spark, monkeypatch):
    rows = [(s, utc(s), None if e is None else utc(e), k, None if v is None else int(v)) for s, k, e, v in _feed(4)]
    samples = spark.createDataFrame(rows, "seq bigint, arrival_time timestamp, event_time timestamp, channel string, bytes bigint")
    rules = spark.createDataFrame(RULES, RULE_SCHEMA)
    expected = {tuple(r) for r in traffic_backtest(samples, rules).collect()}
    _small_tasks(monkeypatch)
    alerts = traffic_backtest(samples, rules)
    assert alerts.rdd.getNumPartitions() == 300 * (1 + 2) / 25
    assert {tuple(r) for r in alerts.collect()} == expected != set()


def _cpu_samples(spark, seed):
    rows = [(seq, utc(seq), None if t is None else utc(t), host, "cpu0", usage) for seq, host, t, usage in _feed(seed)]
    return spark.createDataFrame(rows, "seq bigint, arrival_time timestamp, event_time timestamp, host string, cpu string, usage double")


def test_cpu_windows_are_dealt_to_more_tasks_as_the_feed_grows(spark, monkeypatch):
    samples, rules = _cpu_samples(spark, 5), spark.createDataFrame(RULES, RULE_SCHEMA)
    expected = {tuple(r)[:4]: r.value for r in cpu_backtest(samples, rules).collect()}
    _small_tasks(monkeypatch)
    alerts = cpu_backtest(samples, rules)
    assert alerts.rdd.getNumPartitions() == 2 * 300 * (1 + 4 + 1) / 25  # sums and medians
    assert {tuple(r)[:4]: r.value for r in alerts.collect()} == pytest.approx(expected)


def test_tuned_thresholds_do_not_depend_on_the_number_of_tasks(spark, monkeypatch):
    samples, rules = _cpu_samples(spark, 6), spark.createDataFrame(RULES[2:3], RULE_SCHEMA)
    tuned = lambda: backtest.tuned_thresholds(backtest.cpu_rule_values(samples, rules).select("rule_id", "value"), rules).collect()
    expected = tuned()
    _small_tasks(monkeypatch)
    assert backtest.cpu_rule_values(samples, rules).rdd.getNumPartitions() == 300 / 25  # no rule on the median
    assert tuned() == expected and expected[0].windows > 0


def _windows_by_task(spark, monkeypatch, rule):
    """Fired windows per task, for one host that reports every 30 seconds."""
    monkeypatch.setattr(backtest, "COPIES_PER_TASK", 10)
    rows = [(i, utc(30 * i), utc(30 * i), "busy", "cpu0", float(i % 7)) for i in range(400)]
    samples = spark.createDataFrame(rows, "seq bigint, arrival_time timestamp, event_time timestamp, host string, cpu string, usage double")
    values = backtest.cpu_rule_values(samples, spark.createDataFrame([rule], RULE_SCHEMA))
    return [n for n in values.select("window_start").rdd.mapPartitions(lambda part: [sum(1 for _ in part)]).collect() if n]


def test_many_tasks_share_the_medians_of_a_busy_host(spark, monkeypatch):
    held = _windows_by_task(spark, monkeypatch, (1, "median per minute", "cpu", "median", ">", 1.0, 60, None, 0, None))
    assert sum(held) == 199 and max(held) < 199 / 4


def test_many_tasks_share_the_sliding_windows_of_a_busy_host(spark, monkeypatch):
    held = _windows_by_task(spark, monkeypatch, (1, "peak, 2 min every 30 s", "cpu", "max", ">", 1.0, 120, 30, 0, None))
    assert sum(held) == 399 and max(held) < 399 / 4


def test_rules_with_long_and_short_windows_match_replay(spark):
    rows = [(s, k, e, None if v is None else int(v)) for s, k, e, v in _feed(9)]
    samples = spark.createDataFrame(
        [(s, utc(s), None if e is None else utc(e), k, b) for s, k, e, b in rows],
        "seq bigint, arrival_time timestamp, event_time timestamp, channel string, bytes bigint",
    )
    windows = [(7, None), (20, 5), (30, 45), (60, None), (90, 20), (200, 70), (1200, 100)]
    rules = [(i, "bandwidth", "traffic", "mbps", ">", -1.0, size, slide, 15, 60) for i, (size, slide) in enumerate(windows)]
    got = {(r.rule_id, r.channel, int(r.window_start.timestamp())): r.mbps for r in traffic_backtest(samples, spark.createDataFrame(rules, RULE_SCHEMA)).collect()}
    expected = {}
    for rule in rules:
        expected.update(_brute(rows, rule))
    assert {rule_id for rule_id, _, _ in expected} >= {0, 1, 2, 3, 4, 5}
    assert got == pytest.approx(expected, rel=1e-12)


def test_counts_are_shuffled_before_they_meet_the_rules(spark):
    samples, rules = _cpu_samples(spark, 10), spark.createDataFrame(RULES, RULE_SCHEMA)
    sums = backtest.cpu_rule_values(samples, rules.where("statistic in ('mean', 'max')")).where("statistic != 'median'")
    traffic = backtest.traffic_rule_values(samples.selectExpr("seq", "arrival_time", "event_time", "host AS channel", "CAST(usage AS bigint) AS bytes"), rules)
    for values, medians in ((sums, 1), (traffic, 0)):
        plan = values._jdf.queryExecution().executedPlan().toString()
        assert sum("Exchange hashpartitioning(rule_id" in line for line in plan.splitlines()) <= medians

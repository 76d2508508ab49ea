"""User window functions: accumulators, ordered reduces and whole-window functions."""

from __future__ import annotations

import random
import statistics

import pandas as pd
import pytest
from pyspark.sql import functions as F

from feeds import utc
from pulsegrid.operators.user_windows import window_accumulate, window_batches, window_process, window_reduce


def _rows(n=400, seed=4):
    rnd = random.Random(seed)
    return [(s, rnd.choice(["hot", "hot", "x"]), rnd.randint(0, 600), rnd.randint(0, 9)) for s in rnd.sample(range(100_000), n)]


def _df(spark, rows):
    return spark.createDataFrame([(s, k, utc(t), v) for s, k, t, v in rows], "seq bigint, key string, t timestamp, v bigint")


def _windows(rows):
    groups = {}
    for s, k, t, v in sorted(rows):
        groups.setdefault((k, t - t % 60), []).append(v)
    return groups


def test_reduce_folds_in_order(spark):
    rows = _rows()
    # String concatenation is associative but not commutative, so any change of
    # order would show.
    out = window_reduce(
        _df(spark, rows), ["key"], "t", 60, F.col("v").cast("string"), lambda a, b: F.concat(a, b), out="joined", rows_per_part=16
    ).collect()
    got = {(r.key, int(r.window_start.timestamp())): r.joined for r in out}
    assert got == {ks: "".join(str(v) for v in vs) for ks, vs in _windows(rows).items()}


def test_accumulator_with_finish(spark):
    rows = _rows(seed=5)
    out = window_accumulate(
        _df(spark, rows),
        ["key"],
        "t",
        60,
        accumulators={"n": F.count("v"), "total": F.sum("v")},
        finish={"mean": F.col("total") / F.col("n")},
    ).collect()
    got = {(r.key, int(r.window_start.timestamp())): r.mean for r in out}
    assert got == pytest.approx({ks: statistics.fmean(vs) for ks, vs in _windows(rows).items()})


def test_whole_window_function(spark):
    rows = _rows(seed=6)

    def describe(pdf: pd.DataFrame) -> pd.DataFrame:
        ordered = pdf.sort_values("seq")
        return pd.DataFrame(
            {
                "key": [pdf["key"].iloc[0]],
                "window_start": [pdf["window_start"].iloc[0]],
                "median": [float(ordered["v"].median())],
                "first": [int(ordered["v"].iloc[0])],
            }
        )

    out = window_process(
        _df(spark, rows), ["key"], "t", 60, describe, "key string, window_start timestamp, median double, first bigint"
    ).collect()
    got = {(r.key, int(r.window_start.timestamp())): (r.median, r.first) for r in out}
    assert got == {ks: (statistics.median(vs), vs[0]) for ks, vs in _windows(rows).items()}


@pytest.mark.parametrize("rows_at_once", ["3", "10000"])
def test_window_batches_hold_whole_windows(spark, rows_at_once):
    rows = _rows()
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)

    def total(found, edges):
        first = found.iloc[edges[:-1]]
        return pd.DataFrame({"key": first["key"], "start": first["window_start"].astype("int64") // 10**9, "total": [found["v"][a:b].sum() for a, b in zip(edges[:-1], edges[1:])]})

    spark.conf.set(name, rows_at_once)
    try:
        found = window_batches(_df(spark, rows), ["key"], "t", 60, total, "key string, start long, total long").collect()
    finally:
        spark.conf.set(name, before)
    assert sorted((r.key, r.total) for r in found) == sorted((k, sum(v)) for (k, _), v in _windows(rows).items())

"""Bucketed prefix scan against a row-by-row scan, with a hot key, nulls and NaN."""

from __future__ import annotations

import math
import random

import pytest

from brute import spark_max
from pulsegrid.operators.scan import bucket_width, running_scan


def _same(a, b):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    return a == b


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_running_scan_matches_row_by_row(spark, width):
    rnd = random.Random(width)
    seqs = rnd.sample(range(5000), 400)
    keys = ["hot"] * 200 + [f"k{i % 9}" for i in range(200)]
    rnd.shuffle(keys)
    rows = []
    for s, k in zip(seqs, keys):
        roll = rnd.random()
        v = None if roll < 0.05 else float("nan") if roll < 0.08 else round(rnd.uniform(-5, 100), 2)
        rows.append((s, k, v, f"tag{s % 5}"))
    df = spark.createDataFrame(rows, "seq bigint, key string, v double, tag string")
    out = running_scan(
        df,
        "seq",
        ["key"],
        running_max={"rmax": "v"},
        running_sum={"rsum": "v"},
        earlier_max={"emax": "v"},
        row_number="rn",
        first_value={"first_tag": "tag"},
        total_max={"tmax": "v"},
        width=width,
    ).collect()
    got = {r.seq: r for r in out}
    assert len(got) == len(rows)
    by_key = {}
    for s, k, v, tag in sorted(rows):
        by_key.setdefault(k, []).append((s, v, tag))
    for k, items in by_key.items():
        values = [v for _, v, _ in items]
        for i, (s, v, tag) in enumerate(items):
            r = got[s]
            assert _same(r.rmax, spark_max(values[: i + 1]))
            assert _same(r.emax, spark_max(values[:i]))
            expected_sum = sum(x for x in values[: i + 1] if x is not None)
            if math.isnan(expected_sum):
                assert math.isnan(r.rsum)
            else:
                assert r.rsum == pytest.approx(expected_sum)
            assert r.rn == i + 1
            assert r.first_tag == items[0][2]
            assert _same(r.tmax, spark_max(values))


def test_running_scan_without_keys(spark):
    df = spark.createDataFrame([(s, float(s % 13)) for s in range(0, 300, 3)], "seq bigint, v double")
    out = running_scan(df, "seq", (), running_max={"m": "v"}, row_number="rn", width=10).orderBy("seq").collect()
    best = None
    for i, r in enumerate(out):
        best = r.v if best is None else max(best, r.v)
        assert r.m == best
        assert r.rn == i + 1


def test_bucket_width_follows_size(spark):
    df = spark.range(0, 10_000).withColumnRenamed("id", "seq")
    assert bucket_width(df, "seq", rows_per_bucket=1000, min_buckets=1) == 1000
    assert bucket_width(df, "seq", rows_per_bucket=1 << 30, min_buckets=4) == 2500
    assert bucket_width(spark.range(0).withColumnRenamed("id", "seq"), "seq") == 1

"""Sort-based exact median against Spark's median."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from pulsegrid.operators import quantiles
from pulsegrid.operators.quantiles import exact_median, ranked_aggregates, value_at, value_histogram


def test_exact_median_matches_spark(spark):
    rnd = random.Random(12)
    rows = []
    for _ in range(3000):
        g = rnd.choice(["hot"] * 6 + ["a", "b", "c"])
        roll = rnd.random()
        v = None if roll < 0.03 else float("nan") if roll < 0.04 else float(rnd.choice([rnd.randint(0, 20), rnd.uniform(-5, 5)]))
        rows.append((g, rnd.randint(0, 9), v))
    rows += [("even", 0, x) for x in (10.0, 20.0, 30.0, 100.0)] + [("nulls", 0, None)]
    df = spark.createDataFrame(rows, "g string, w int, v double")
    got = {(r.g, r.w): (r.median, r.n) for r in exact_median(df, ["g", "w"], "v", count="n").collect()}
    expected = {
        (r.g, r.w): (r.m, r.n)
        for r in df.groupBy("g", "w").agg(F.median("v").alias("m"), F.count("v").alias("n")).collect()
        if r.n > 0
    }
    assert got.keys() == expected.keys()
    for k, (m, n) in expected.items():
        assert got[k][1] == n
        if math.isnan(m):
            assert math.isnan(got[k][0])
        else:
            assert math.isclose(got[k][0], m, rel_tol=1e-15, abs_tol=1e-15), k
    assert got[("even", 0)] == (25.0, 4)


def test_large_groups_are_ranked_by_several_tasks(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.choice([rnd.gauss(0, 9), float(rnd.randint(0, 3)), float("nan"), -0.0])) for g in ["hot"] * 4000 + ["other"] * 900 + ["small"] * 40]
    hist = value_histogram(spark.createDataFrame(rows, "g string, v double"), ["g"], "v").cache()
    places = [F.max("_total").alias("n")] + [value_at(F.ceil(F.col("_total") * share), "v").alias(f"p{k}") for k, share in enumerate((0.001, 0.3, 0.5, 1.0))]
    found = {r.g: tuple(r)[1:] for r in ranked_aggregates(hist, "g", "v", places).collect()}
    assert found.keys() == {"hot", "other", "small"}
    for g, (n, *values) in found.items():
        ordered = sorted((v for k, v in rows if k == g), key=lambda v: (math.isnan(v), v))
        assert n == len(ordered)
        for share, value in zip((0.001, 0.3, 0.5, 1.0), values):
            want = ordered[math.ceil(n * share) - 1]
            assert value == want or math.isnan(value) and math.isnan(want)


def test_tasks_and_ranges_grow_with_the_rows(spark, monkeypatch):
    rnd = random.Random(5)
    values = [rnd.choice([rnd.gauss(0, 9), 1.0]) for _ in range(3000)]
    df = spark.createDataFrame([("g", v) for v in values], "g string, v double").repartition(8)
    monkeypatch.setattr(quantiles, "ROWS_PER_TASK", 50)
    hist = value_histogram(df, ["g"], "v", tasks=quantiles.tasks_for(df))
    assert hist.rdd.getNumPartitions() == 60
    assert 1 < hist.where("v = 1").count() <= 8  # several tasks count a frequent value
    aggs = [F.count_distinct("_range").alias("ranges"), value_at(F.floor(F.col("_total") / 4), "v").alias("low"), value_at(F.col("_total"), "v").alias("top")]
    found = ranked_aggregates(hist.cache(), "g", "v", aggs).first()
    assert found.ranges > 64
    assert (found.low, found.top) == (sorted(values)[749], max(values))

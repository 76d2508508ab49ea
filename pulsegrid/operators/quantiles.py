"""Exact medians and other ranked values by sorting within groups.

Spark's ``median`` / ``percentile`` keep a map from value to count per group in an
object buffer; with many groups per task the aggregate falls back to sorting
those buffers, which is slow, and a group with many distinct values must hold
its whole map in memory. Here a value is found by its rank as follows:

1. a histogram: rows counted per ``(group, value)``, combined map-side, so
   repeated values cost nothing and a hot group shrinks to its distinct values;
2. a running count per group in value order (a sort that can spill);
3. the value whose run of ranks holds the wanted one. A median is the mean of the
   values at ranks ``floor((n + 1) / 2)`` and ``ceil((n + 1) / 2)``.

That suits many groups of moderate size, such as the reports of a host in a minute. For few
and very large groups, :func:`ranked_aggregates` first cuts each into ranges of values, which
separate tasks sort; each starts to count where the ranges before it end. Approximate quantiles
give the cuts. They decide only how evenly the work is spread, so ranks stay exact. Ranges and
tasks grow in number with the rows, so the memory of a task does not.

Values are ordered as Spark orders them: NaN above every number. Nulls are not
counted.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec

# Rows that a task counts or sorts on average, where groups are large.
ROWS_PER_TASK = 1 << 20
# Ranges of values into which a large group is cut: for each task, and at least. Both are powers of two.
RANGES_PER_TASK, RANGES = 4, 64
# Most tasks that count the rows of one frequent value.
TASKS_PER_VALUE = 16


def tasks_for(rows: DataFrame) -> int:
    """How many tasks should share ``rows``, which are counted: pass a stored table."""
    return max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(rows.count() / ROWS_PER_TASK))


def value_histogram(df: DataFrame, group: Sequence[str], value: str, weight: Column | None = None, tasks: int | None = None) -> DataFrame:
    """Rows per ``(group, value)`` as ``_n`` (or the sum of ``weight``); null values dropped.

    If ``tasks`` is given, that many tasks count. Several share a frequent value, which then has a
    few rows in the result; ranks are the same.
    """
    n = F.count(F.lit(1)) if weight is None else F.sum(weight)
    rows = df.where(F.col(value).isNotNull())
    if tasks is None:
        return rows.groupBy(*group, value).agg(n.alias("_n"))
    parts = rows.withColumn("_part", F.pmod(F.spark_partition_id(), F.lit(TASKS_PER_VALUE)))
    return parts.repartition(tasks, *group, value, "_part").groupBy(*group, value, "_part").agg(n.alias("_n")).drop("_part")


def value_at(rank: Column, value: str) -> Column:
    """Aggregate over a ranked histogram: the value at a rank from 1 on, smallest first."""
    holds = (F.col("_cum") - F.col("_n") + 1 <= rank) & (rank <= F.col("_cum"))
    return F.max(F.when(holds, F.col(value)))


def _running(*keys: str) -> WindowSpec:
    return Window.partitionBy(*keys).rowsBetween(Window.unboundedPreceding, 0)


def ranked_aggregates(hist: DataFrame, group: str, value: str, aggs: Sequence[Column]) -> DataFrame:
    """``aggs`` for each of a few large groups, over a histogram with counts in ``_n``.

    They may use ``_cum``, the rows up to a value, and ``_total``, the rows of the group.
    Several tasks sort each group. ``hist`` is read four times, so pass a stored table.
    Rows without a group are left out. Cuts and range sizes are broadcast, about thirty
    bytes for each group and range, and four to eight ranges for each million rows.
    """
    tasks = tasks_for(hist)
    ranges = max(RANGES, 1 << math.ceil(math.log2(RANGES_PER_TASK * tasks)))
    shares = [k / ranges for k in range(1, ranges)]
    cuts = hist.groupBy(group).agg(F.percentile_approx(value, shares, 10 * ranges).alias("_cuts"))
    rows = hist.join(F.broadcast(cuts), group).withColumn("_range", F.lit(0))
    step = ranges // 2
    while step:  # a binary search for the number of cuts below the value
        below = F.get("_cuts", F.col("_range") + (step - 1)) < F.col(value)
        rows = rows.withColumn("_range", F.col("_range") + F.when(below, step).otherwise(0))
        step //= 2
    rows = rows.drop("_cuts")
    starts = rows.groupBy(group, "_range").agg(F.sum("_n").alias("_held")).select(
        group, "_range", (F.sum("_held").over(_running(group).orderBy("_range")) - F.col("_held")).alias("_before"),
        F.sum("_held").over(Window.partitionBy(group)).alias("_total"),
    )
    counted = rows.repartition(tasks, group, "_range").withColumn("_cum", F.sum("_n").over(_running(group, "_range").orderBy(value)))
    return counted.join(F.broadcast(starts), [group, "_range"]).withColumn("_cum", F.col("_cum") + F.col("_before")).groupBy(group).agg(*aggs)


def median_from_histogram(
    hist: DataFrame,
    group: Sequence[str],
    value: str,
    out: str = "median",
    count: str | None = None,
    extra: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Per group: exact median of a histogram with counts in ``_n``.

    ``count`` names an optional column with the number of values; ``extra[out]``
    are further aggregates over the histogram rows, computed in the same pass.
    """
    ranked = hist.withColumn("_cum", F.sum("_n").over(_running(*group).orderBy(value))).withColumn("_total", F.sum("_n").over(Window.partitionBy(*group)))
    middle = (F.col("_total") + 1) / 2
    aggs = [((value_at(F.floor(middle), value) + value_at(F.ceil(middle), value)) / 2).alias(out)]
    if count:
        aggs.append(F.max("_total").alias(count))
    aggs.extend(agg.alias(name) for name, agg in (extra or {}).items())
    return ranked.groupBy(*group).agg(*aggs)


def exact_median(df: DataFrame, group: Sequence[str], value: str, out: str = "median", count: str | None = None) -> DataFrame:
    """Per group of ``df``: exact median of non-null ``value`` (see module notes)."""
    return median_from_histogram(value_histogram(df, group, value), group, value, out, count)

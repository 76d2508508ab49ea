"""Distributed ordered scans: running maxima, earlier-row maxima and row numbers.

A running aggregate "over all earlier rows of a key in arrival order" is a prefix
scan. Written as one analytic window (``partitionBy(key).orderBy(seq)``) it puts a
whole key, or with no key the whole feed, into a single task; one hot host or
channel then decides the run time.

This module splits the order column into ranges ("buckets") and computes the scan
in two levels:

1. per ``(key, bucket)``: the bucket's maximum, row count, first value and so on,
   a small table with one row per non-empty bucket;
2. per key, an ordered scan over that small table gives each bucket what all
   earlier buckets carry in;
3. every row joins its bucket's carry (the join key includes the bucket, so it is
   never skewed) and finishes the scan inside its own bucket.

The large input is shuffled once, on ``(key, bucket)``; the join and the final
window share that partitioning. Bucket widths are derived from the observed range
and row count of the order column, so they follow the data size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_ROWS_PER_BUCKET = 1 << 20


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def bucket_width(df: DataFrame, order: str, rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET, min_buckets: int | None = None) -> int:
    """Width of order ranges so that buckets hold about ``rows_per_bucket`` rows.

    Runs one small aggregate (min, max, count of the order column). At least
    ``min_buckets`` buckets are made (default: the cluster's default parallelism),
    so the final in-bucket scans spread over the cluster even for modest inputs.
    """
    row = df.agg(F.min(order).alias("lo"), F.max(order).alias("hi"), F.count(F.lit(1)).alias("n")).first()
    if row is None or row["n"] == 0 or row["lo"] is None:
        return 1
    if min_buckets is None:
        min_buckets = df.sparkSession.sparkContext.defaultParallelism
    n_buckets = max(1, math.ceil(row["n"] / max(1, rows_per_bucket)), min_buckets)
    span = int(row["hi"]) - int(row["lo"]) + 1
    return max(1, math.ceil(span / n_buckets))


def running_scan(
    df: DataFrame,
    order: str,
    partition_by: Sequence[str] = (),
    *,
    running_max: Mapping[str, str | Column] | None = None,
    running_sum: Mapping[str, str | Column] | None = None,
    earlier_max: Mapping[str, str | Column] | None = None,
    row_number: str | None = None,
    first_value: Mapping[str, str | Column] | None = None,
    total_max: Mapping[str, str | Column] | None = None,
    width: int | None = None,
    rows_per_bucket: int = DEFAULT_ROWS_PER_BUCKET,
    tasks: int | None = None,
) -> DataFrame:
    """Add ordered-scan columns to ``df``, per ``partition_by`` key, in ``order``.

    * ``running_max[out] = v``: greatest ``v`` over rows with order <= this row's.
    * ``running_sum[out] = v``: sum of non-null ``v`` over rows with order <= this
      row's (0 when there are none).
    * ``earlier_max[out] = v``: greatest ``v`` over rows with order < this row's
      (null for the first row).
    * ``row_number = out``: 1-based position of the row in ``order``.
    * ``first_value[out] = v``: ``v`` of the key's row with the least order
      (kept even when null).
    * ``total_max[out] = v``: greatest ``v`` over the whole key.

    ``order`` must be an integral column, unique within a key for ``row_number``
    and ``earlier_max``. Maxima follow Spark's ordering: nulls are skipped and NaN
    ranks above every number.

    Buckets are dealt to ``tasks`` tasks, by default to the session's number of shuffle
    partitions. A number that grows with the input keeps the memory of a task the same.
    """
    running_max = dict(running_max or {})
    running_sum = dict(running_sum or {})
    earlier_max = dict(earlier_max or {})
    first_value = dict(first_value or {})
    total_max = dict(total_max or {})
    keys = list(partition_by)
    if width is None:
        width = bucket_width(df, order, rows_per_bucket)

    bucket = "_scan_bucket"
    data = df.withColumn(bucket, F.floor(F.col(order) / F.lit(width)).cast("long"))

    # Values the scan reads, materialised once so expressions are not repeated.
    vals: dict[str, Column] = {}
    for group in (running_max, running_sum, earlier_max, total_max, first_value):
        for out, v in group.items():
            vals[f"_scan_v_{out}"] = _c(v)
    for name, expr in vals.items():
        data = data.withColumn(name, expr)

    # Level 1: one row per non-empty (key, bucket).
    aggs = []
    for out in list(running_max) + list(earlier_max) + list(total_max):
        aggs.append(F.max(f"_scan_v_{out}").alias(f"_scan_b_{out}"))
    for out in running_sum:
        aggs.append(F.coalesce(F.sum(f"_scan_v_{out}"), F.lit(0)).alias(f"_scan_b_{out}"))
    for out in first_value:
        aggs.append(F.min_by(f"_scan_v_{out}", F.col(order)).alias(f"_scan_f_{out}"))
    aggs.append(F.min(order).alias("_scan_bmin"))
    aggs.append(F.count(F.lit(1)).alias("_scan_bcount"))
    buckets = data.groupBy(*keys, bucket).agg(*aggs)

    # Level 2: scan over buckets of each key.
    before = Window.partitionBy(*keys).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    carry_cols = [*keys, bucket]
    carry = buckets.select(
        *carry_cols,
        *[F.max(f"_scan_b_{o}").over(before).alias(f"_scan_c_{o}") for o in list(running_max) + list(earlier_max)],
        *[F.coalesce(F.sum(f"_scan_b_{o}").over(before), F.lit(0)).alias(f"_scan_c_{o}") for o in running_sum],
        *[F.max(f"_scan_b_{o}").over(whole).alias(f"_scan_t_{o}") for o in total_max],
        *[F.min_by(f"_scan_f_{o}", F.col("_scan_bmin")).over(whole).alias(f"_scan_first_{o}") for o in first_value],
        F.coalesce(F.sum("_scan_bcount").over(before), F.lit(0)).alias("_scan_c_count"),
    )

    # Level 3: every row takes its bucket's carry and finishes inside the bucket.
    if tasks:
        data = data.repartition(tasks, *keys, bucket)
    joined = data.join(carry, on=carry_cols, how="left")
    inside = Window.partitionBy(*keys, bucket).orderBy(order)
    upto = inside.rowsBetween(Window.unboundedPreceding, 0)
    prior = inside.rowsBetween(Window.unboundedPreceding, -1)
    out_cols = []
    for o in running_max:
        out_cols.append(F.greatest(F.col(f"_scan_c_{o}"), F.max(f"_scan_v_{o}").over(upto)).alias(o))
    for o in running_sum:
        out_cols.append((F.col(f"_scan_c_{o}") + F.coalesce(F.sum(f"_scan_v_{o}").over(upto), F.lit(0))).alias(o))
    for o in earlier_max:
        out_cols.append(F.greatest(F.col(f"_scan_c_{o}"), F.max(f"_scan_v_{o}").over(prior)).alias(o))
    if row_number:
        out_cols.append((F.col("_scan_c_count") + F.row_number().over(inside)).alias(row_number))
    for o in total_max:
        out_cols.append(F.col(f"_scan_t_{o}").alias(o))
    for o in first_value:
        out_cols.append(F.col(f"_scan_first_{o}").alias(o))
    return joined.select(*df.columns, *out_cols)

"""User-defined functions over each key and time window of a feed.

Three forms, from most to least scalable:

* :func:`window_accumulate` - an accumulator written as mergeable Spark aggregate
  Columns (create / add / merge are Spark's own) plus a finishing Column over the
  accumulator values. It is partially aggregated before the shuffle and runs on
  streams as well, so it is the form to use for hot keys.
* :func:`window_reduce` - a binary function ``(acc, x) -> Column`` folded over
  the window's values in ``seq`` order. The function must be associative: values
  are folded per ``seq`` range first and the partial results are folded again,
  so no group holds a whole hot window.
* :func:`window_batches` - a function that gets many whole windows at once, as pandas
  columns with the edges between windows, and returns any number of rows. A window is
  held whole in a worker's memory, so it suits bounded windows.
* :func:`window_process` - the same with one call per window (key, bounds and all rows),
  which is simpler to write and slower.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsegrid.operators.scan import bucket_width
from pulsegrid.operators.windows import assign_windows

WINDOW_COLUMNS = ["window_start", "window_end"]


def window_accumulate(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_s: int,
    accumulators: Mapping[str, Column],
    finish: Mapping[str, Column],
    slide_s: int | None = None,
) -> DataFrame:
    """Per key and window: aggregate ``accumulators``, then add ``finish`` columns
    computed from them (accumulator names are visible to ``finish``)."""
    windowed = assign_windows(df, time_col, size_s, slide_s)
    acc = windowed.groupBy(*keys, *WINDOW_COLUMNS).agg(*[a.alias(n) for n, a in accumulators.items()])
    for name, expr in finish.items():
        acc = acc.withColumn(name, expr)
    return acc


def window_reduce(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_s: int,
    value: Column | str,
    fn: Callable[[Column, Column], Column],
    out: str = "reduced",
    slide_s: int | None = None,
    order: str = "seq",
    rows_per_part: int = 1 << 16,
) -> DataFrame:
    """Fold an associative ``fn`` over each window's non-null values in ``order``."""
    v = F.col(value) if isinstance(value, str) else value
    width = bucket_width(df, order, rows_per_part, min_buckets=1)
    windowed = assign_windows(df.withColumn("_v", v).where(F.col("_v").isNotNull()), time_col, size_s, slide_s)
    windowed = windowed.withColumn("_part", F.floor(F.col(order) / F.lit(width)))

    def fold(items: Column) -> Column:
        ordered = F.array_sort(items)
        head = F.element_at(ordered, 1)["v"]
        return F.aggregate(F.slice(ordered, 2, F.greatest(F.size(ordered) - 1, F.lit(0))), head, lambda acc, x: fn(acc, x["v"]))

    partial = windowed.groupBy(*keys, *WINDOW_COLUMNS, "_part").agg(
        fold(F.collect_list(F.struct(F.col(order).alias("o"), F.col("_v").alias("v")))).alias("_r"),
        F.min(order).alias("_o"),
    )
    return partial.groupBy(*keys, *WINDOW_COLUMNS).agg(
        fold(F.collect_list(F.struct(F.col("_o").alias("o"), F.col("_r").alias("v")))).alias(out)
    )


def window_batches(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_s: int,
    fn: Callable[[pd.DataFrame, np.ndarray], pd.DataFrame],
    schema: StructType | str,
    slide_s: int | None = None,
) -> DataFrame:
    """Call ``fn(rows, edges)`` with the rows of many whole windows, ordered by time within each.

    Window ``i`` is ``rows[edges[i]:edges[i + 1]]``, its bounds are in ``window_start`` and
    ``window_end``. ``fn`` returns a pandas DataFrame matching ``schema``.
    """
    windowed = assign_windows(df, time_col, size_s, slide_s)
    place = F.row_number().over(Window.partitionBy(*keys, *WINDOW_COLUMNS).orderBy(time_col))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []  # the last window so far, which the next batch may continue

        def call(rows: pd.DataFrame, edges: np.ndarray) -> Iterator[pd.DataFrame]:
            found = fn(rows.drop(columns="_place"), edges)
            if len(found):
                yield found

        for batch in batches:
            starts = np.flatnonzero(batch["_place"].to_numpy() == 1)
            if not len(starts):
                held.append(batch)
                continue
            whole = pd.concat([*held, batch[: starts[-1]]], ignore_index=True)
            if len(whole):
                yield from call(whole, np.append(np.flatnonzero(whole["_place"].to_numpy() == 1), len(whole)))
            held = [batch[starts[-1] :]]
        if held:
            whole = pd.concat(held, ignore_index=True)
            yield from call(whole, np.array([0, len(whole)]))

    return windowed.withColumn("_place", place).mapInPandas(run, schema)


def window_process(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    size_s: int,
    fn: Callable[[pd.DataFrame], pd.DataFrame],
    schema: StructType | str,
    slide_s: int | None = None,
) -> DataFrame:
    """Call ``fn(pdf)`` once per key and window with all of the window's rows as a
    pandas DataFrame (bounds in ``window_start``/``window_end``); ``fn`` returns a
    pandas DataFrame matching ``schema``."""

    def each(rows: pd.DataFrame, edges: np.ndarray) -> pd.DataFrame:
        found = [fn(rows[a:b].reset_index(drop=True)) for a, b in zip(edges[:-1], edges[1:])]
        return pd.concat([f for f in found if len(f)] or found[:1], ignore_index=True)

    return window_batches(df, keys, time_col, size_s, each, schema, slide_s)

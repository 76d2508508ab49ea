"""Tuple text for text sinks: ``(a,b,c)`` with doubles written the JVM way.

A double is written as the shortest decimal that reads back as the same value,
with at least one digit after the point. Magnitudes from 0.001 up to (not
including) 10 million are positional (``99.2``, ``100.0``); others use
``d.dddE<exp>`` (``5.0E-4``, ``1.0E7``). ``NaN`` and ``Infinity`` are spelled out.

The shortest digits come from Python's ``repr``, which is exact; the layout is
applied inside an Arrow-batched pandas UDF, so the only Python is this small
per-value helper.
"""

from __future__ import annotations

import math
from decimal import Decimal

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType


def java_double_text(x: float) -> str:
    if x is None:
        return None
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0.0:
        return "-0.0" if math.copysign(1.0, x) < 0 else "0.0"
    sign = "-" if x < 0 else ""
    _, digits, exp = Decimal(repr(abs(x))).as_tuple()
    ds = "".join(str(d) for d in digits).rstrip("0") or "0"
    # value = 0.d1d2d3... * 10**point
    point = len(digits) + exp
    a = abs(x)
    if 1e-3 <= a < 1e7:
        if point <= 0:
            return f"{sign}0.{'0' * (-point)}{ds}"
        if point >= len(ds):
            return f"{sign}{ds}{'0' * (point - len(ds))}.0"
        return f"{sign}{ds[:point]}.{ds[point:]}"
    mantissa = ds[0] + "." + (ds[1:] or "0")
    return f"{sign}{mantissa}E{point - 1}"


@pandas_udf(StringType())
def _java_double_text_udf(values: pd.Series) -> pd.Series:
    return values.map(lambda v: java_double_text(float(v)))


def double_text(c: Column | str) -> Column:
    """Column form of :func:`java_double_text`."""
    col = (F.col(c) if isinstance(c, str) else c).cast("double")
    # Arrow hands nulls to pandas as NaN, so nulls are kept on the JVM side.
    return F.when(col.isNotNull(), _java_double_text_udf(col))


def tuple_text(*parts: Column) -> Column:
    """``'(' + p1 + ',' + p2 + ... + ')'`` with no spaces added."""
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))

"""Tuple text for text sinks, with doubles written the JVM way."""

from __future__ import annotations

import math
import random

from pulsegrid.functions.render import double_text, java_double_text, tuple_text


def test_double_text_layouts():
    cases = [
        (99.2, "99.2"),
        (100.0, "100.0"),
        (80.5, "80.5"),
        (86.26666666666667, "86.26666666666667"),
        (0.0012715657552083333, "0.0012715657552083333"),
        (0.001, "0.001"),
        (5e-4, "5.0E-4"),
        (1e7, "1.0E7"),
        (9999999.0, "9999999.0"),
        (12345678.9, "1.23456789E7"),
        (1e21, "1.0E21"),
        (-0.0, "-0.0"),
        (0.0, "0.0"),
        (-1.5, "-1.5"),
        (float("nan"), "NaN"),
        (float("inf"), "Infinity"),
        (float("-inf"), "-Infinity"),
        (1.0e-10, "1.0E-10"),
        (123.456e-5, "0.00123456"),
    ]
    for value, text in cases:
        assert java_double_text(value) == text, value


def test_double_text_reads_back():
    rnd = random.Random(7)
    for _ in range(2000):
        x = rnd.uniform(-1, 1) * 10 ** rnd.randint(-12, 15)
        assert float(java_double_text(x)) == x
        assert "." in java_double_text(x)


def test_tuple_text_column(spark):
    df = spark.createDataFrame(
        [("10.8.22.1", "cpu2", 99.2), ("h", "c", float("nan")), ("h", "c", None)], "host string, cpu string, usage double"
    )
    out = [r.t for r in df.select(tuple_text("host", "cpu", double_text("usage")).alias("t")).collect()]
    assert out[0] == "(10.8.22.1,cpu2,99.2)"
    assert out[1] == "(h,c,NaN)"
    assert out[2] == "(h,c)"

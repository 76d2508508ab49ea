"""CPU and traffic line rules: published cases and malformed lines."""

from __future__ import annotations

import math

from feeds import lines_df

from pulsegrid.plans.ingest import classify_cpu_lines, classify_traffic_lines, parse_cpu_lines, parse_traffic_lines


def _by_line(df, *cols):
    return {r["line"]: tuple(r[c] for c in cols) for r in df.collect()}


def test_cpu_published_lines_keep_repeats(spark):
    lines = [
        "1563452056 10.8.22.1 cpu0 80.5",
        "1563452051 10.8.22.1 cpu2 10.5",
        "1563452051 10.8.22.1 cpu2 10.5",
    ]
    out = parse_cpu_lines(lines_df(spark, lines)).orderBy("seq").collect()
    assert [(r.host, r.cpu, r.usage) for r in out] == [
        ("10.8.22.1", "cpu0", 80.5),
        ("10.8.22.1", "cpu2", 10.5),
        ("10.8.22.1", "cpu2", 10.5),
    ]
    assert out[0].event_time.timestamp() == 1563452056


def test_cpu_line_rule_on_odd_lines(spark):
    # Malformed lines made up for the test.
    cases = {
        "": (False, "empty"),
        "1563452056 h cpu0": (False, "missing_token"),
        "1563452056 h cpu0 n/a": (False, "bad_usage"),
        "1563452056 h cpu0 NULL": (False, "bad_usage"),
        "1563452056 h cpu0 --": (False, "bad_usage"),
        "1563452056 h cpu0 12,5": (False, "bad_usage"),
        "1563452056 h cpu0 0x1F": (False, "bad_usage"),
        "1563452056 h cpu0 12%": (False, "bad_usage"),
        "1563452056  h cpu0 12.5": (False, "bad_usage"),  # doubled space shifts tokens: token 3 is cpu0
        "1563452056\th cpu0 12.5": (False, "missing_token"),  # a tab does not split
        " 1563452056 h cpu0 12.5": (False, "bad_usage"),
        "1563452056 h cpu0 12.5 extra tokens": (True, None),
        "1563452056 h cpu0 12.5\r": (True, None),
        "1563452056 h cpu0 NaN": (True, None),
        "1563452056 h cpu0 0.9312E2": (True, None),
        "1563452056 h cpu0 -0.0": (True, None),
        "1563452056 h cpu0 .5": (True, None),
        "1563452056 h cpu0 +250.0": (True, None),
        "1563452056 h cpu0 -Infinity": (True, None),
        "x  cpu0 7": (True, None),  # empty host is kept as it is
    }
    got = _by_line(classify_cpu_lines(lines_df(spark, list(cases))), "good", "reason")
    assert got == cases
    parsed = _by_line(parse_cpu_lines(lines_df(spark, list(cases))).join(lines_df(spark, list(cases)), "seq"), "usage", "host")
    assert parsed["1563452056 h cpu0 0.9312E2"][0] == 93.12
    assert math.isnan(parsed["1563452056 h cpu0 NaN"][0])
    assert math.copysign(1.0, parsed["1563452056 h cpu0 -0.0"][0]) < 0
    assert parsed["1563452056 h cpu0 -Infinity"][0] == float("-inf")
    assert parsed["x  cpu0 7"] == (7.0, "")


def test_cpu_event_time_token(spark):
    lines = ["-5 h c 1", "abc h c 1", "12a h c 1", "99999999999999999999999 h c 1", "0 h c 1"]
    got = _by_line(classify_cpu_lines(lines_df(spark, lines)), "good", "event_time")
    assert all(g for g, _ in got.values())
    assert got["-5 h c 1"][1].timestamp() == -5
    assert got["abc h c 1"][1] is None
    assert got["12a h c 1"][1] is None
    assert got["99999999999999999999999 h c 1"][1] is None
    assert got["0 h c 1"][1].timestamp() == 0


def test_traffic_time_forms(spark):
    # Minutes, seconds and fractions all read at UTC+8 and cut to whole seconds.
    lines = [
        "2019-08-28T10:00 www.163.com 1",
        "2019-08-28T10:00:00 www.163.com 1",
        "2019-08-28T10:00:00.987 www.163.com 1",
        "2019-02-30T10:00:00 www.163.com 1",
        "2019/08/28T10:00:00 www.163.com 1",
        "1566957600 www.163.com 1",
        "2019-08-28T10:00:00+08:00 www.163.com 1",
        "2019-08-28T25:00:00 www.163.com 1",
    ]
    got = _by_line(classify_traffic_lines(lines_df(spark, lines)), "untimed_good", "timed_good", "event_time", "reason")
    for line in lines[:3]:
        assert got[line][:2] == (True, True)
        assert got[line][2].timestamp() == 1566957600
    for line in lines[3:]:
        assert got[line] == (True, False, None, "bad_time")


def test_traffic_bytes_forms(spark):
    # Byte tokens, good and malformed, made up for the test.
    cases = {
        "2019-08-28T10:00 c 0": 0,
        "2019-08-28T10:00 c -42": -42,
        "2019-08-28T10:00 c +42": 42,
        "2019-08-28T10:00 c 0042": 42,
        "2019-08-28T10:00 c 600000000000": 600000000000,
        "2019-08-28T10:00 c 9223372036854775807": 9223372036854775807,
        "2019-08-28T10:00 c 9223372036854775808": None,
        "2019-08-28T10:00 c 1.5e6": None,
        "2019-08-28T10:00 c 123.0": None,
        "2019-08-28T10:00 c -": None,
        "2019-08-28T10:00 c NaN": None,
        "2019-08-28T10:00 c 1,024": None,
        "2019-08-28T10:00 c 12MB": None,
        "2019-08-28T10:00 c 5\r": None,
        "2019-08-28T10:00 c 5 extra": 5,
        "2019-08-28T10:00 c": None,
        "": None,
    }
    df = lines_df(spark, list(cases))
    got = _by_line(classify_traffic_lines(df), "untimed_good", "bytes", "reason")
    for line, value in cases.items():
        assert got[line][0] == (value is not None), line
        assert got[line][1] == value, line
    assert got[""][2] == "empty"
    assert got["2019-08-28T10:00 c"][2] == "missing_token"
    assert got["2019-08-28T10:00 c 12MB"][2] == "bad_bytes"
    # The untimed rule never looks at token 0; the timed rule does.
    mixed = lines_df(spark, ["garbage c 7", "2019-08-28T10:00 c 7"])
    assert parse_traffic_lines(mixed).count() == 2
    assert parse_traffic_lines(mixed, timed=True).count() == 1


def test_channel_names_are_exact(spark):
    # Composed and decomposed spellings and case variants stay distinct keys.
    lines = ["2019-08-28T10:00 café.example 1", "2019-08-28T10:00 café.example 1", "2019-08-28T10:00 CAFÉ.example 1"]
    assert parse_traffic_lines(lines_df(spark, lines)).select("channel").distinct().count() == 3

"""Gap sessions against a sequential sessionizer."""

from __future__ import annotations

import random

from feeds import utc
from pulsegrid.operators.sessions import session_of_rows, sessions


def _df(spark, rows):
    return spark.createDataFrame(
        [(i, k, None if t is None else utc(t), b) for i, (k, t, b) in enumerate(rows)],
        "seq bigint, key string, t timestamp, b bigint",
    )


def test_session_edge(spark):
    out = sessions(_df(spark, [("k", 0, 1), ("k", 60, 1), ("k", 121, 1)]), ["key"], "t", 60, sums={"b": "b"}).collect()
    got = sorted((r.session_start.timestamp(), r.session_end.timestamp(), r.rows) for r in out)
    assert got == [(0, 120, 2), (121, 181, 1)]


def test_sessions_match_sequential(spark):
    rnd = random.Random(9)
    rows = []
    for _ in range(500):
        k = rnd.choice(["hot", "hot", "hot", "a", "b"])
        t = None if rnd.random() < 0.02 else rnd.randint(0, 20_000)
        rows.append((k, t, rnd.choice([None, 3, 7])))
    expected = set()
    for k in {r[0] for r in rows}:
        pts = sorted(((t, b) for kk, t, b in rows if kk == k and t is not None), key=lambda p: p[0])
        cur = None
        for t, b in pts:
            if cur is None or t - cur[1] > 60:
                if cur:
                    expected.add((k, cur[0], cur[1] + 60, cur[2], cur[3]))
                cur = [t, t, 0, 0]
            cur[1] = t
            cur[2] += 1
            cur[3] += b or 0
        expected.add((k, cur[0], cur[1] + 60, cur[2], cur[3]))
    out = sessions(_df(spark, rows), ["key"], "t", 60, sums={"b": "b"}).collect()
    got = {(r.key, int(r.session_start.timestamp()), int(r.session_end.timestamp()), r.rows, r.b) for r in out}
    assert got == expected
    tagged = session_of_rows(_df(spark, rows), ["key"], "t", 60).collect()
    assert len(tagged) == sum(1 for r in rows if r[1] is not None)
    starts = {(k, s) for k, s, *_ in expected}
    assert all((r.key, int(r.session_start.timestamp())) in starts for r in tagged)

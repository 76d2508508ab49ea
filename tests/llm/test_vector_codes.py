import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pulsegrid.llm import vector_codes

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 400), st.sampled_from([1, 3, 40, 2**26]))
def test_trees_assign_like_a_full_comparison(seed, n, spread):
    rng = np.random.default_rng(seed)
    points, entries = (rng.integers(-spread, spread + 1, (k, 3)) for k in (n, 9))
    tree = vector_codes.build_tree(points)
    assert sorted(tree.order) == list(range(n))
    found, sums, counts = vector_codes.assign(tree, points, entries)
    nearest = ((points[:, None] - entries[None]) ** 2).sum(-1).argmin(1)
    assert found.tolist() == nearest.tolist()
    assert counts.tolist() == np.bincount(nearest, minlength=9).tolist()
    assert sums.tolist() == [points[nearest == k].sum(0).tolist() for k in range(9)]


def test_nodes_cover_their_points_and_siblings_lie_apart():
    points = np.random.default_rng(3).integers(-90, 90, (3000, 4))
    tree = vector_codes.build_tree(points)
    for node in tree.nodes:
        own = points[tree.order[node["start"] :][: node["size"]]]
        assert np.sqrt(((own - points[node["centre"]]) ** 2).sum(1)).max() <= node["radius"]
        centres = points[tree.nodes["centre"][node["child"] :][: node["children"]]]
        gaps = np.sqrt(((centres[:, None] - centres[None]) ** 2).sum(-1))[~np.eye(len(centres), dtype=bool)]
        assert not len(gaps) or gaps.min() > node["radius"] / 2 - 1e-3


def plain(rows, parts, entries, rounds):
    """Lloyd's rounds over lists of whole numbers."""
    kept = sorted((k, [math.floor(256 * x) for x in v]) for k, v, *_ in rows if v is not None and all(x is not None and math.isfinite(x) for x in v))
    size = len(kept[0][1]) // parts
    cut = lambda v, p: v[p * size : (p + 1) * size]
    books = [[cut(v, p) for _, v in kept[:entries]] for p in range(parts)]
    gap = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    best = lambda part, book: min(range(len(book)), key=lambda e: (gap(part, book[e]), e))
    for _ in range(rounds):
        for p, book in enumerate(books):
            groups = {}
            for _, v in kept:
                groups.setdefault(best(cut(v, p), book), []).append(cut(v, p))
            for e, own in groups.items():
                book[e] = [sum(x) // len(own) for x in zip(*own)]
    codes = {k: [best(cut(v, p), books[p]) for p in range(parts)] for k, v in kept}
    return {k: (bytes(codes[k]), sum(gap(cut(v, p), books[p][codes[k][p]]) for p in range(parts))) for k, v in kept}, books


def vectors(n=300):
    """Made up for the test: clustered, repeated, null and non-finite vectors in mixed order."""
    rng = random.Random(4)
    f32 = lambda x: float(np.float32(x))
    rows = [(k, [f32(rng.choice([-1, 0, 1]) + rng.gauss(0, 0.2)) for _ in range(12)], k % 3 or None, "c", None) for k in range(n)]
    rows += [(n + k, rows[5][1], 1, None, None) for k in range(60)]
    bad = [None, *([x, *[0.5] * 11] for x in (None, math.nan, math.inf, -math.inf))]
    rows += [(-1 - k, v, 2, None, None) for k, v in enumerate(bad)]
    rng.shuffle(rows)
    return rows


def test_codes_equal_a_plain_version(spark, monkeypatch):
    monkeypatch.setattr(vector_codes, "TREE_VECTORS", 70)
    rows = vectors()
    codes, books = vector_codes.compressed(spark.createDataFrame(rows, SCHEMA).repartition(3), carry=["label"], parts=4, entries=10)
    expected, expected_books = plain(rows, 4, 10, 2)
    labels = {k: label for k, _, label, *_ in rows}
    assert {r.vec_id: (bytes(r.code), r.error) for r in codes.collect()} == expected
    assert all(r.label == labels[r.vec_id] for r in codes.collect())
    assert books.tolist() == expected_books


def test_few_and_no_vectors(spark):
    few = spark.createDataFrame([r for r in vectors() if r[0] in (7, 8)] + [(900, [1.0] * 12, None, None, None)], SCHEMA)
    codes, _ = vector_codes.compressed(few, parts=4)
    assert {r.error for r in codes.collect()} == {0}
    codes, books = vector_codes.compressed(few.limit(0))
    assert codes.count() == 0 and books.size == 0


def test_unfit_lengths_are_refused(spark):
    with pytest.raises(ValueError, match="equal parts"):
        vector_codes.compressed(spark.createDataFrame([(1, [1.0] * 12, 1, "", "")], SCHEMA))

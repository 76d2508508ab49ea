import hashlib
import re
from collections import defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from rows import documents, texts

from pulsegrid.llm import exact_duplicates as ed


@settings(max_examples=60, deadline=None)
@given(st.lists(st.lists(st.integers(0, 2**64 - 1) | st.integers(0, 3), min_size=1), min_size=1, max_size=5))
def test_filters_merge_without_loss(tasks):
    packed = [ed.pack(*np.unique(np.array(t, np.uint64), return_counts=True)) for t in tasks]
    fingerprints, counts = np.unique(np.array(sum(tasks, []), np.uint64), return_counts=True)
    found = ed.merged(packed)
    assert found[0].tolist() == fingerprints.tolist() and found[1].tolist() == counts.tolist()


def expected(rows):
    groups = defaultdict(list)
    for k, text in enumerate(rows):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(k)
    return {k: (ids[0], len(ids), k == ids[0], hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for k in ids}


def found(frame):
    return {r[0]: tuple(r[1:]) for r in frame.collect()}


def test_groups_equal_a_plain_grouping(spark):
    rows = [*texts(), *texts()[::2], "a  b", "a\tb", "a b", " a b", "", None, *["copy of many"] * 500]
    assert found(ed.exact_duplicates(documents(spark, rows))) == expected(rows)


def test_equal_fingerprints_do_not_join_texts(spark, monkeypatch):
    rows = ["one", "two", "two", "three", None]
    monkeypatch.setattr(ed.F, "xxhash64", lambda column: F.lit(5).cast("long"))
    assert found(ed.exact_duplicates(documents(spark, rows))) == expected(rows)


def test_repeated_and_missing_ids(spark):
    docs = spark.createDataFrame([(1, "x"), (1, "x"), (None, "x"), (None, "y"), (2, "z")], "doc_id long, text string")
    rows = sorted((tuple(r)[:4] for r in ed.exact_duplicates(docs).collect()), key=str)
    assert rows == sorted([(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, True), (2, 2, 1, True)], key=str)


def test_empty_table(spark):
    assert ed.exact_duplicates(documents(spark, [])).count() == 0

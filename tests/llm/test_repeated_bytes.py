import random

import numpy as np
from rows import documents, texts

from pulsegrid.llm import repeated_bytes


def brute(rows):
    seen, out = set(), {}
    for k, text in enumerate(rows):
        data = (text or "").encode()
        gone = np.zeros(len(data) + 2, int)
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        for i, s in enumerate(strings):
            if s in seen:
                gone[i + 1 : i + 51] = 1
        seen.update(strings)
        edges = np.flatnonzero(np.diff(gone))
        out[k] = (len(data), [tuple(map(int, x)) for x in edges.reshape(-1, 2)], bytes(b for b, g in zip(data, gone[1:], strict=False) if not g))
    return out


def test_removal_equals_that_of_every_string(spark, monkeypatch):
    monkeypatch.setattr(repeated_bytes, "PART_BYTES", 20_000)  # several parts from few rows
    rows = [*texts(), "x" * 200, "y" + "x" * 49, "ab" * 60, None]
    found = repeated_bytes.drop_repeated_bytes(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found} == brute(rows)


def test_contexts_of_a_crowded_anchor_are_not_brought_together(spark, monkeypatch):
    compare, most = repeated_bytes._compared, 40

    def bounded(table):
        rows = np.concatenate([repeated_bytes._unpack(x.as_py(), repeated_bytes.CONTEXT) for x in table["content"]])
        _, n = np.unique(rows["right"][:, : repeated_bytes.ANCHOR], axis=0, return_counts=True)
        assert n.max() <= most
        return compare(table)

    monkeypatch.setattr(repeated_bytes, "_compared", bounded)
    monkeypatch.setattr(repeated_bytes, "CROWDED", most, raising=False)
    monkeypatch.setattr(repeated_bytes, "PART_BYTES", 20_000)
    rng = random.Random(5)
    own = lambda: "".join(rng.choice("abcdefgh") for _ in range(70))
    passage = own()
    rows = [*texts(), *(own() + passage + own() for _ in range(300)), passage * 3, None]
    found = repeated_bytes.drop_repeated_bytes(documents(spark, rows)).collect()
    assert {r.doc_id: (r.n_bytes, [tuple(s) for s in r.spans], bytes(r.kept)) for r in found} == brute(rows)


def test_order_and_common_beginnings():
    rng = random.Random(4)
    strings = ["".join(rng.choice("ab") for _ in range(3)) + "c" * 36 + "".join(rng.choice("ab") for _ in range(11)) for _ in range(400)]
    order, common = repeated_bytes.ordered(np.array([list(s.encode()) for s in strings], np.uint8))
    ranked = [strings[k] for k in order]
    assert ranked == sorted(strings)
    assert common.tolist() == [0] + [next((k for k in range(50) if a[k] != b[k]), 50) for a, b in zip(ranked, ranked[1:])]


def test_missing_ids_and_empty_table(spark):
    text = "0123456789" * 6
    rows = spark.createDataFrame([(None, text), (None, text), (4, text), (4, text)], "doc_id long, text string")
    assert sorted((str(r.doc_id), len(r.kept)) for r in repeated_bytes.drop_repeated_bytes(rows).collect()) == [("4", 60), ("4", 60), ("None", 0), ("None", 0)]
    assert repeated_bytes.drop_repeated_bytes(documents(spark, [])).count() == 0

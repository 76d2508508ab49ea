import re

import numpy as np
from rows import documents, fold, texts

from pulsegrid.llm import near_duplicates as nd
from pulsegrid.llm.components import components


def brute(rows):
    sets = {}
    for k, text in enumerate(rows):
        words = re.findall(r"[^\x20\x09-\x0D]+", fold(text or ""))
        sets[k] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    low = {k: k for k in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] & sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]) and low[a] > low[b]:
                    low[a], changed = low[b], True
    return {k: (len(s), low[k], low[k] == k) for k, s in sets.items()}


def test_classes_equal_those_of_all_pairs(spark):
    found = {r[0]: tuple(r)[1:] for r in nd.near_duplicates(documents(spark)).collect()}
    assert found == brute(texts())
    assert len({c for _, c, _ in found.values()}) < len(found)


def test_repeated_and_missing_ids(spark):
    text = "one two three four five six seven"
    rows = spark.createDataFrame([(1, text), (1, text), (2, text), (None, text), (3, None)], "doc_id long, text string")
    found = sorted((tuple(r) for r in nd.near_duplicates(rows).collect()), key=str)
    assert found == sorted([(1, 3, 1, True), (2, 3, 1, False), (3, 0, 3, True), (None, 0, None, True)], key=str)


def test_empty_table(spark):
    assert nd.near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_estimate_follows_the_similarity():
    rng = np.random.default_rng(3)
    common, a, b = (rng.integers(1, 1 << 63, n, dtype=np.uint64) for n in (800, 100, 100))
    text, value = np.repeat([0, 1], 900), np.concatenate([common, a, common, b])
    rows = nd.registers(text, value, 2)
    assert abs(nd.estimate(rows[:1], rows[1:], np.array([900]), np.array([900]))[0] - 0.8) < 0.12


def test_components_of_a_chain_and_a_star(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(100, k) for k in range(101, 120)] + [(5, 5)]
    found = {r[0]: r[1] for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, **{k: 100 for k in range(100, 120)}}

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest
from rows import documents, fold, texts

from pulsegrid.llm import resampling

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def buckets(text):
    words = WORD.findall(fold(text or ""))
    return words, [zlib.crc32(f.encode()) % 10_000 for f in [*words, *(f"{a} {b}" for a, b in zip(words, words[1:]))]]


def plain(docs, target, percent=25, seed=7):
    s, t = Counter(b for x in docs for b in buckets(x)[1]), Counter(b for x in target for b in buckets(x)[1])
    S, T = s.total() + 10_000, t.total() + 10_000
    gain = [math.floor(1000 * math.log((t[b] + 1) * S / ((s[b] + 1) * T))) for b in range(10_000)]
    out, fit = {}, []
    for k, text in enumerate(docs):
        words, own = buckets(text)
        weight = sum(gain[b] for b in own) // len(own) if own else 0
        h = int(hashlib.sha256(f"{seed}:{k}".encode()).hexdigest()[:8], 16)
        score = weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
        out[k] = [len(words), len(own), weight, score, None]
        if len(words) >= 20:
            fit.append((-score, k))
    for rank, (_, k) in enumerate(sorted(fit)[: len(fit) * percent // 100], 1):
        out[k][4] = rank
    return {k: tuple(v) for k, v in out.items()}


ODD = ["w" * 47 + " " + "W" * 48 + " " + "w" * 49 + " " + "x" * 500, "ONE\ntwo\r\n\n\nthree four", "\n\n", "é中 a-b_c"]


@pytest.mark.parametrize("percent", [25, 100])
def test_draw_equals_a_plain_version(spark, percent):
    rows = [*texts(), *ODD, *texts()]
    target = [texts()[9], "one two\nthree", None, *ODD]
    found = resampling.resampled(documents(spark, rows), documents(spark, target), percent=percent)
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain(rows, target, percent)


def test_empty_tables(spark):
    assert resampling.resampled(documents(spark, []), documents(spark, ["a b"])).count() == 0
    found = resampling.resampled(documents(spark), documents(spark, []))
    assert {r.doc_id: tuple(r)[1:] for r in found.collect()} == plain(texts(), [])


def test_equal_scores_go_by_id(spark, monkeypatch):
    monkeypatch.setattr(resampling, "noise", lambda id_col, seed: resampling.F.lit(0).cast("long"))
    rows = ["same words over and over again " * 5] * 40
    found = resampling.resampled(documents(spark, rows), documents(spark, ["a"]))
    assert {r.doc_id: r["rank"] for r in found.collect() if r["rank"]} == {k: k + 1 for k in range(10)}

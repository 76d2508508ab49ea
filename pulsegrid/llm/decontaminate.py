"""Benchmark decontamination: winnowed fingerprints, joined and extended to shared spans.

Of every nine consecutive 5-word runs, the one with the least hash is a fingerprint, so
two texts that share 13 words share a fingerprint inside them. A document's fingerprints
are looked up among those of the benchmark; each match is extended word by word, and
spans of at least 13 words are hits. Shorter benchmark items are looked up whole.
"""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from pulsegrid.llm.textbatch import ALPHANUMERIC, run_hashes, slices, words

WINDOW_WORDS = 13
RUN_WORDS = 5
#: A benchmark reaches the executors in parts of about this many characters of text.
PART_CHARS = 16 << 20


def winnow(runs: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Positions of the leftmost least hash in every full window of runs of one owner."""
    width = WINDOW_WORDS - RUN_WORDS + 1
    if len(runs) < width:
        return np.zeros(0, np.int64)
    best, at = runs[: len(runs) - width + 1].copy(), np.arange(len(runs) - width + 1)
    for k in range(1, width):
        later = runs[k : k + len(best)]
        less = later < best
        best[less], at[less] = later[less], np.flatnonzero(less) + k
    return np.unique(at[owner[: len(best)] == owner[width - 1 :]])


@dataclass
class Benchmark:
    """Fingerprints of items, in order of their hash, with all words for the extension."""

    names: np.ndarray
    word: np.ndarray
    item: np.ndarray
    print_hash: np.ndarray
    print_at: np.ndarray
    short: dict[int, tuple[np.ndarray, np.ndarray]] = field(default_factory=dict)


def index(names: list[str], texts: list[str | None]) -> Benchmark:
    parts = [(t.first, words(t, ALPHANUMERIC)) for t in slices(pa.array(texts, pa.string()))]
    word = np.concatenate([w.hash for _, w in parts] or [np.zeros(0, np.uint64)])
    item = np.concatenate([w.text + first for first, w in parts] or [np.zeros(0, np.int64)])
    size = np.bincount(item, minlength=len(texts))
    runs = run_hashes(word, RUN_WORDS)
    whole = item[: len(runs)] == item[len(item) - len(runs) :]
    starts = np.flatnonzero(whole)
    at = starts[winnow(runs[starts], item[starts])]
    at = at[np.argsort(runs[at], kind="stable")]
    built = Benchmark(np.array(names, object), word, item, runs[at], at)
    first = np.cumsum(size) - size
    for n in range(1, WINDOW_WORDS):
        own = np.flatnonzero(size == n)
        if len(own):
            value = run_hashes(word, n)[first[own]]
            order = np.argsort(value, kind="stable")
            built.short[n] = value[order], own[order]
    return built


def _pairs(value: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All (i, j) with value[i] == among[j]; ``among`` is sorted."""
    low, high = np.searchsorted(among, value, "left"), np.searchsorted(among, value, "right")
    i = np.repeat(np.arange(len(value)), high - low)
    return i, np.arange(len(i)) - np.repeat(np.cumsum(high - low) - high + low, high - low) + low[i]


def hits(word: np.ndarray, text: np.ndarray, bench: Benchmark) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of words (first, end) that an item's windows cover, and the item of each."""
    found = []
    runs = run_hashes(word, RUN_WORDS)
    starts = np.flatnonzero(text[: len(runs)] == text[len(text) - len(runs) :])
    prints = starts[winnow(runs[starts], text[starts])]
    i, j = _pairs(runs[prints], bench.print_hash)
    if len(i):
        here, there = prints[i], bench.print_at[j]

        def reach(step: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
            """How many words beyond a and b agree, in the direction of ``step``."""
            n, going = np.zeros(len(a), np.int64), np.ones(len(a), bool)
            for k in range(1, WINDOW_WORDS - RUN_WORDS + 1):
                x, y = a + k * step, b + k * step
                going = going & (x >= 0) & (x < len(word)) & (y >= 0) & (y < len(bench.word))
                x, y = np.where(going, x, 0), np.where(going, y, 0)
                going = going & (word[x] == bench.word[y]) & (text[x] == text[a]) & (bench.item[y] == bench.item[b])
                n += going
            return n

        left, right = reach(-1, here, there), reach(1, here + RUN_WORDS - 1, there + RUN_WORDS - 1)
        full = left + right + RUN_WORDS >= WINDOW_WORDS
        found.append((here[full] - left[full], here[full] + RUN_WORDS + right[full], bench.item[there[full]]))
    for n, (value, item) in bench.short.items():
        runs = run_hashes(word, n)
        inside = np.flatnonzero(text[: len(runs)] == text[len(text) - len(runs) :])
        i, j = _pairs(runs[inside], value)
        found.append((inside[i], inside[i] + n, item[j]))
    return tuple(np.concatenate([f[k] for f in found] or [np.zeros(0, np.int64)]) for k in range(3))


def _united(first: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Spans merged where they touch or overlap, as rows of (first, end)."""
    order = np.argsort(first, kind="stable")
    first, end = first[order], np.maximum.accumulate(end[order])
    new = np.ones(len(first), bool)
    new[1:] = first[1:] > end[:-1]
    last = np.append(np.flatnonzero(new)[1:] - 1, len(first) - 1)
    return np.stack([first[new], end[last]], 1)


def _matcher(shared):
    @F.arrow_udf("struct<n_words: long, spans: binary, items: array<string>>")
    def match(column: pa.Array) -> pa.Array:
        bench, sizes, spans, items = shared.value, [], [None] * len(column), [[]] * len(column)
        for texts in slices(column):
            w = words(texts, ALPHANUMERIC)
            sizes.append(w.per_text)
            before = np.cumsum(w.per_text) - w.per_text
            first, end, item = hits(w.hash, w.text, bench)
            owner = w.text[first]
            order = np.argsort(owner, kind="stable")
            for own in np.split(order, np.flatnonzero(np.diff(owner[order])) + 1) if len(order) else []:
                k = owner[own[0]]
                spans[texts.first + k] = (_united(first[own], end[own]) - before[k]).astype("<i8").tobytes()
                items[texts.first + k] = sorted(set(bench.names[np.unique(item[own])]))
        n_words = np.concatenate(sizes or [np.zeros(0, np.int64)])
        return pa.StructArray.from_arrays([pa.array(n_words, pa.int64()), pa.array(spans, pa.binary()), pa.array(items, pa.list_(pa.string()))], ["n_words", "spans", "items"])

    return match


@F.arrow_udf(LongType())
def _covered(spans: pa.Array) -> pa.Array:
    """Words in the union of each row's lists of spans."""
    out = np.zeros(len(spans), np.int64)
    for k, row in enumerate(spans.to_pylist()):
        if row:
            both = np.frombuffer(b"".join(row), "<i8").reshape(-1, 2)
            out[k] = np.diff(_united(both[:, 0], both[:, 1]), axis=1).sum()
    return pa.array(out)


def contamination(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id") -> DataFrame:
    """Per document: n_words, n_hit (words in spans shared with an item), and the items.

    Words are runs of digits, letters and characters outside ASCII, with A-Z in lower
    case. An item's windows are its runs of 13 words, or all of it if it has fewer. Null
    texts have no words, and an item without an id is listed as an empty string. Rows that
    repeat an id are one document: the most words and the union of the spans.

    The benchmark is the query set: it reaches the executors in parts of a fixed size, and
    the documents are read once for each part.
    """
    known = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("name"), F.col(text_col).alias("text")).where(F.length("text") > 0)
    parts = -(-(known.agg(F.sum(F.length("text"))).first()[0] or 0) // PART_CHARS) or 1
    found = None
    for part in range(parts):
        rows = known.where(F.pmod(F.xxhash64("name", "text"), F.lit(parts)) == part).collect()
        shared = docs.sparkSession.sparkContext.broadcast(index([r["name"] for r in rows], [r["text"] for r in rows]))
        one = docs.select(F.col(id_col).alias("id"), _matcher(shared)(text_col).alias("found")).select("id", "found.*")
        found = one if found is None else found.unionByName(one)
    return (
        found.groupBy("id").agg(F.max("n_words").alias("n_words"), F.collect_list("spans").alias("spans"), F.array_sort(F.array_distinct(F.flatten(F.collect_list("items")))).alias("items"))
        .select(F.col("id").alias(id_col), "n_words", _covered("spans").alias("n_hit"), "items")
    )


def is_contaminated(n_hit, n_words):
    """The rule on a document: at least one word in twenty lies in a shared span."""
    return (n_hit > 0) & (n_hit * 20 >= n_words)

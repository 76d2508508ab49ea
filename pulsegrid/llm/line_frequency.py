"""Quality rules: measures of each document, and lines that too many of a host's documents share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.storage import settled
from pulsegrid.llm.textbatch import BYTE_VALUES, NOT_SPACE, Texts, range_hashes, run_hashes, slices, words

#: A line is boilerplate in more different documents of its host than this, however large the host.
MOST_DOCUMENTS = 20
#: A document is depleted when boilerplate holds more than this share of its words, or leaves
#: fewer than a document needs at least.
MOST_REMOVED = 0.5
LEAST_WORDS = 50
SYMBOLS = np.isin(np.arange(256), [*b"#*$%&|<>"])
#: Bytes that begin a character in UTF-8.
LEADING = (np.arange(256) & 0xC0) != 0x80
MEASURES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeated(group: np.ndarray, value: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Whether each (group, value) occurs again anywhere, and whether it occurred before."""
    order = np.lexsort((value, group))
    same = (group[order][1:] == group[order][:-1]) & (value[order][1:] == value[order][:-1])
    again, before = np.zeros(len(order), bool), np.zeros(len(order), bool)
    again[order[:-1][same]] = again[order[1:][same]] = before[order[1:][same]] = True
    return again, before


def measure(texts: Texts) -> tuple[np.ndarray, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The five measures of each text, and its distinct lines: text, hash, words in all copies.

    Lines are compared across documents as sequences of words with A-Z in lower case.
    """
    n = len(texts)

    def total(marked: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(marked)])
        return sums[texts.ends] - sums[texts.starts]

    exact, folded = words(texts, NOT_SPACE, fold=False), words(texts, NOT_SPACE)
    runs = run_hashes(exact.hash, 3)
    inside = np.flatnonzero(exact.text[: len(runs)] == exact.text[len(exact.text) - len(runs) :])
    again, _ = _repeated(exact.text[inside], runs[inside])
    covered = np.zeros(len(exact.text), bool)
    for k in range(3):
        covered[inside[again] + k] = True

    breaks = np.flatnonzero(texts.data == 10)
    edges = np.unique(np.concatenate([texts.starts, breaks + 1, [len(texts.data)]]))
    line = np.searchsorted(edges, exact.start, "right") - 1
    first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if len(line) else np.zeros(0, np.int64)
    end = np.append(first[1:], len(line)) if len(first) else first
    text = exact.text[first]
    begins, stops = edges[line[first]], edges[line[first] + 1]
    stops = stops - (texts.data[stops - 1] == 10)
    _, before = _repeated(text, range_hashes(BYTE_VALUES[texts.data], begins, stops))
    measures = np.stack([
        exact.per_text, total(NOT_SPACE[texts.data] & LEADING[texts.data]), total(SYMBOLS[texts.data]),
        np.bincount(text[before], minlength=n), np.bincount(exact.text[covered], minlength=n),
    ])

    value = range_hashes(folded.hash, first, end)
    order = np.lexsort((value, text))
    new = np.flatnonzero(np.concatenate([[True], (text[order][1:] != text[order][:-1]) | (value[order][1:] != value[order][:-1])])) if len(order) else order
    held = np.add.reduceat((end - first)[order], new) if len(new) else new
    return measures, (text[order][new], value[order][new], held)


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(3)):
            measures, (text, value, held) = measure(texts)
            offsets = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
            lines = pa.StructArray.from_arrays([pa.array(value.view(np.int64)), pa.array(held, pa.int64())], ["line", "held"])
            yield pa.RecordBatch.from_arrays(
                [batch.column(k).slice(texts.first, len(texts)) for k in (0, 1, 2)] + [pa.array(m, pa.int64()) for m in measures] + [pa.ListArray.from_arrays(offsets, lines)],
                ["id", "host", "digest", *MEASURES, "lines"],
            )


def judge_quality(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Measures of each document, ``base_failed``, ``n_removed`` (words in boilerplate) and ``kept``.

    A document fails at once with under 50 words, or when repeated three-word windows hold
    over half of them. Otherwise lines that too many documents of its host share are
    removed, and it is rejected as depleted if they held over half of its words or leave it
    under 50. Equal texts of a host count once, so that copies of a document don't make its
    own lines boilerplate. Each row is judged on its own, whatever its id; documents without
    a host share one; a null text has no words.
    """
    id_type = docs.schema[id_col].dataType.simpleString()
    schema = f"id {id_type}, host string, digest long, {', '.join(f'{m} long' for m in MEASURES)}, lines array<struct<line: long, held: long>>"
    host = F.coalesce(F.col(host_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), host.alias("host"), F.xxhash64(text_col).alias("digest"), F.col(text_col).alias("text"))
    measured = settled(rows.mapInArrow(_measured, schema).withColumn("row", F.monotonically_increasing_id()))
    lines = measured.select("row", "host", "digest", F.explode("lines").alias("l")).select("row", "host", "digest", "l.*")

    def over_limit(rows: DataFrame, documents: Column) -> DataFrame:
        """Lines in too many documents; written, so that joining them can spread a very common one."""
        return settled(rows.groupBy("host", "line").agg(documents.alias("n")).where(F.col("n") > MOST_DOCUMENTS).select("host", "line"))

    # Few lines are in enough rows; only for those is it worth telling equal texts apart.
    held = settled(lines.join(over_limit(lines, F.count("*")), ["host", "line"]))
    common = over_limit(held, F.count_distinct("digest"))
    removed = held.join(common, ["host", "line"]).groupBy("row").agg(F.sum("held").alias("n_removed"))
    failed = (F.col("n_words") < LEAST_WORDS) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    depleted = (F.col("n_removed") > F.col("n_words") * MOST_REMOVED) | (F.col("n_words") - F.col("n_removed") < LEAST_WORDS)
    return (
        measured.drop("lines", "digest").join(removed, "row", "left").withColumn("n_removed", F.coalesce("n_removed", F.lit(0).cast("long")))
        .select(F.col("id").alias(id_col), *MEASURES, failed.alias("base_failed"), "n_removed", (~failed & ~depleted).alias("kept"))
    )

"""Exact duplicates by counting quotient filters and a comparison of full texts.

A counting quotient filter keeps 64-bit fingerprints in ascending order: the leading bits,
the quotient, say in which run an entry lies, and only the remainder is stored, with a
count where it is over one. Each task builds filters of its own texts. Filters of the same
range of fingerprints merge without loss, as their entries are sorted. Fingerprints that
the merged filters count more than once lead to the texts that are compared in full.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.storage import settled

#: Documents whose fingerprints one merged filter holds, on average, and fewest filters.
DOCUMENTS_PER_FILTER, LEAST_FILTERS = 1 << 20, 64
#: Fingerprints that a task gathers before it writes filters.
TASK_FINGERPRINTS = 1 << 20


def pack(fingerprints: np.ndarray, counts: np.ndarray) -> bytes:
    """A filter of ascending distinct 64-bit fingerprints with their counts.

    It has about as many quotients as entries. One bit for each quotient tells whether it
    has a run, one for each entry whether its run ends there, and one whether it is counted.
    """
    n = len(fingerprints)
    quotient_bits = max(1, int(n).bit_length())
    kept_bits = np.uint64(64 - quotient_bits)
    quotient = fingerprints >> kept_bits
    width = (64 - quotient_bits + 7) // 8
    remainder = (fingerprints & ((np.uint64(1) << kept_bits) - np.uint64(1))).astype("<u8")
    occupied = np.zeros(1 << quotient_bits, bool)
    occupied[quotient.astype(np.int64)] = True
    last = np.ones(n, bool)
    last[:-1] = quotient[1:] != quotient[:-1]
    repeated = counts > 1
    parts = [np.array([n], "<i8"), np.packbits(occupied), np.packbits(last), np.packbits(repeated), remainder.view(np.uint8).reshape(n, 8)[:, :width], counts[repeated].astype("<i8")]
    return b"".join(part.tobytes() for part in parts)


def unpack(packed: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The fingerprints of a filter, ascending, and their counts."""
    n = int(np.frombuffer(packed, "<i8", 1)[0])
    quotient_bits = max(1, n.bit_length())
    width, at = (64 - quotient_bits + 7) // 8, 8

    def bits(size: int) -> np.ndarray:
        nonlocal at
        part = np.frombuffer(packed, np.uint8, (size + 7) // 8, at)
        at += len(part)
        return np.unpackbits(part, count=size).astype(bool)

    occupied, last, repeated = bits(1 << quotient_bits), bits(n), bits(n)
    remainder = np.zeros((n, 8), np.uint8)
    remainder[:, :width] = np.frombuffer(packed, np.uint8, n * width, at).reshape(n, width)
    run = np.cumsum(last) - last
    quotient = np.flatnonzero(occupied)[run].astype(np.uint64)
    counts = np.ones(n, np.int64)
    counts[repeated] = np.frombuffer(packed, "<i8", int(repeated.sum()), at + n * width)
    return (quotient << np.uint64(64 - quotient_bits)) | remainder.view("<u8").reshape(n), counts


def merged(filters: Iterable[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All fingerprints of several filters, ascending, with the sums of their counts."""
    entries = [unpack(f) for f in filters]
    fingerprints, counts = (np.concatenate(part) for part in zip(*entries, strict=True))
    order = np.argsort(fingerprints, kind="stable")  # merges runs that are sorted already
    fingerprints, counts = fingerprints[order], counts[order]
    first = np.flatnonzero(np.append(True, fingerprints[1:] != fingerprints[:-1]))
    return fingerprints[first], np.add.reduceat(counts, first)


def _task_filters(range_bits: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def written() -> pa.RecordBatch:
            fingerprints, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            ranges = (fingerprints >> np.uint64(64 - range_bits)).astype(np.int64)
            cuts = np.flatnonzero(ranges[1:] != ranges[:-1]) + 1
            packed = [pack(f, c) for f, c in zip(np.split(fingerprints, cuts), np.split(counts, cuts), strict=True)]
            return pa.RecordBatch.from_arrays([pa.array(ranges[np.append(0, cuts)]), pa.array(packed, pa.binary())], ["part", "filter"])

        for batch in batches:
            if batch.num_rows:
                held.append(batch.column(0).to_numpy().view(np.uint64))
            if sum(map(len, held)) >= TASK_FINGERPRINTS:
                yield written()
        if held:
            yield written()

    return build


def _repeated_fingerprints(table: pa.Table) -> pa.Table:
    fingerprints, counts = merged(table["filter"].to_pylist())
    return pa.table({"fingerprint": fingerprints[counts > 1].view(np.int64)})


def normalised(text: Column) -> Column:
    """``text`` with each run of white space (space, tab to carriage return) as one space; null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, keep_id, group_size, kept and text_sha256, of its text with white space normalised.

    Rows with equal texts form a group, and ``keep_id`` is the smallest id in it. Null texts
    count as empty, so they and texts without a character form one group. Rows that repeat
    an id and its text all count and are kept or dropped alike. A row without an id is kept
    only if no row of its group has one. An empty table gives an empty result.

    Unequal texts with the same fingerprint are told apart, because suspected texts are
    grouped by the text itself. Spark counts them within each task before it shuffles them,
    and a group of any size sends one row for each task. Texts without a suspected copy are
    never shuffled.
    """
    rows = docs.select(F.col(id_col).alias("id"), normalised(F.col(text_col)).alias("text"))
    keyed = rows.withColumn("fingerprint", F.xxhash64("text"))
    range_bits = (max(LEAST_FILTERS, -(-docs.count() // DOCUMENTS_PER_FILTER)) - 1).bit_length()
    filters = keyed.select("fingerprint").mapInArrow(_task_filters(range_bits), "part long, filter binary")
    suspected = settled(filters.groupBy("part").applyInArrow(_repeated_fingerprints, "fingerprint long"))

    same = keyed.join(suspected, "fingerprint", "left_semi").groupBy("text").agg(F.min("id").alias("keep_id"), F.count("*").alias("group_size"))
    groups = settled(same.where("group_size > 1").select(F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"))
    found = rows.select("id", F.sha2("text", 256).alias("text_sha256")).join(groups, "text_sha256", "left")
    keep = F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
    return found.select(
        F.col("id").alias(id_col), keep.alias("keep_id"), F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"), F.col("id").eqNullSafe(keep).alias("kept"), "text_sha256"
    )

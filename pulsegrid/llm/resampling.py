"""Importance resampling: draw documents whose words are distributed as in a target corpus.

Every word and every two neighbouring words are features, hashed into buckets. A bucket's
gain is the logarithm of its share in the target over its share in the documents, and a
document's weight is the mean gain of its features. Random noise on the weights makes the
highest scores a draw without replacement.

The documents' features are counted by line: equal lines are merged first, each distinct
line is counted once and multiplied by its occurrences, and the pairs of words with a line
break between them are added.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pulsegrid.llm.storage import settled
from pulsegrid.llm.textbatch import ALPHANUMERIC, Texts, slices, words

BUCKETS = 10_000
#: Documents with fewer words are never drawn; of the others, this percentage is.
LEAST_WORDS, DRAWN_PERCENT = 20, 25
#: Scores whose counts are summed together before the order of all scores is worked out.
SCORE_BAND = 256

#: Byte at a time, the remainder table of the CRC-32 that zlib and Spark compute.
_CRC = reduce(lambda c, _: np.where(c & 1, (c >> 1) ^ 0xEDB88320, c >> 1), range(8), np.arange(256, dtype=np.int64)).astype(np.uint32)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
#: Longer words are hashed one by one.
_LONG_WORD = 48


def _crc_after(before: np.ndarray, data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """CRC-32 of what ``before`` is the checksum of, followed by each range of ``data``."""
    state, length = ~before, end - start
    live = np.flatnonzero(length <= _LONG_WORD)
    for k in range(_LONG_WORD):
        live = live[length[live] > k]
        if not len(live):
            break
        now = state[live]
        state[live] = _CRC[(now ^ data[start[live] + k]) & 255] ^ (now >> np.uint32(8))
    state = ~state
    for k in np.flatnonzero(length > _LONG_WORD):
        state[k] = zlib.crc32(data[start[k] : end[k]].tobytes(), int(before[k]))
    return state


def features(texts: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Number of words in each text; then each feature's text, bucket and whether it spans a line break."""
    w = words(texts, ALPHANUMERIC)
    data = _LOWER[texts.data]
    single = _crc_after(np.zeros(len(w.start), np.uint32), data, w.start, w.end)
    first = np.flatnonzero(w.text[1:] == w.text[:-1])
    space = np.full(len(first), 32, np.uint8)
    spaced = _crc_after(single[first], space, np.arange(len(first)), np.arange(1, len(first) + 1))
    double = _crc_after(spaced, data, w.start[first + 1], w.end[first + 1])
    breaks = np.append(0, np.cumsum(texts.data == 10))
    broken = np.append(np.zeros(len(single), bool), breaks[w.start[first + 1]] > breaks[w.end[first]])
    return w.per_text, np.append(w.text, w.text[first]), (np.append(single, double) % BUCKETS).astype(np.int64), broken


def _counted(totals: np.ndarray) -> pa.RecordBatch:
    used = np.flatnonzero(totals)
    return pa.RecordBatch.from_arrays([pa.array(used), pa.array(totals[used])], ["bucket", "n"])


def _of_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        times = batch.column(1).to_numpy()
        for texts in slices(batch.column(0)):
            _, text, bucket, _ = features(texts)
            np.add.at(totals, bucket, times[texts.first + text])
    yield _counted(totals)


def _across_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(BUCKETS, np.int64)
    for batch in batches:
        for texts in slices(batch.column(0)):
            _, _, bucket, broken = features(texts)
            totals += np.bincount(bucket[broken], minlength=BUCKETS)
    yield _counted(totals)


def bucket_counts(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    text = docs.select(F.col(text_col).alias("text")).where("text is not null")
    lines = text.select(F.explode(F.split("text", "\n")).alias("line")).where("line != ''").groupBy("line").agg(F.count("*").alias("n"))
    counts = lines.mapInArrow(_of_lines, "bucket long, n long").union(text.where(F.contains("text", F.lit("\n"))).mapInArrow(_across_lines, "bucket long, n long"))
    totals = np.zeros(BUCKETS, np.int64)
    for row in counts.groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        totals[row["bucket"]] = row["n"]
    return totals


def gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Per bucket, 1000 times the logarithm of target share over source share, each count raised by one; rounded down."""
    all_source, all_target = int(source.sum()) + BUCKETS, int(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * all_source / ((s + 1.0) * all_target))) for s, t in zip(source.tolist(), target.tolist(), strict=True)], np.int64)


def weighed(docs: DataFrame, gain: np.ndarray, text_col: str = "text") -> Column:
    """A struct of n_words, n_features and weight, the mean gain rounded down, for each whole text."""
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    @F.arrow_udf("struct<n_words: long, n_features: long, weight: long>")
    def weigh(column: pa.Array) -> pa.Array:
        out = np.zeros((3, len(column)), np.int64)
        for texts in slices(column):
            n_words, text, bucket, _ = features(texts)
            n = np.bincount(text, minlength=len(texts))
            total = np.zeros(len(texts), np.int64)
            np.add.at(total, text, shared.value[bucket])
            out[:, texts.first : texts.first + len(texts)] = n_words, n, total // np.maximum(n, 1)
        return pa.StructArray.from_arrays([pa.array(x) for x in out], ["n_words", "n_features", "weight"])

    return weigh(text_col)


def noise(id_col: str, seed: int) -> Column:
    """1000 times a Gumbel variable that follows from seed and id alone, rounded down."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256), 1, 8), 16, 10).cast("double")
    return F.floor(-1000 * F.ln(-F.ln((drawn + 0.5) / 4294967296.0)))


def resampled(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", target_text: str = "text", percent: int = DRAWN_PERCENT, seed: int = 7) -> DataFrame:
    """Each row's id, n_words, n_features, weight, score, and rank if it is drawn.

    Of the rows with at least 20 words, ``percent`` percent (rounded down) with the highest
    scores are drawn and ranked from 1 on; equal scores go by id, the smallest first, and
    rows that also share their id in any order. Null and empty texts have no features and
    the weight 0. An empty target or table gives results as well: without a target, rare
    words weigh most.

    The order of all scores comes from the number of rows at each score, so no task sorts
    more than the rows of one score. Scores spread over thousands of values by the noise.
    """
    gain = gains(bucket_counts(docs, text_col), bucket_counts(target, target_text))
    found = docs.select(F.col(id_col).alias("id"), weighed(docs, gain, text_col).alias("found")).select("id", "found.*")
    scored = settled(found.withColumn("score", F.col("weight") + noise("id", seed)))
    fit = F.col("n_words") >= LEAST_WORDS
    band = F.floor(F.col("score") / SCORE_BAND)
    at_score = scored.where(fit).groupBy("score").agg(F.count("*").alias("n")).withColumn("band", band)
    before = Window.rowsBetween(Window.unboundedPreceding, -1)
    bands = at_score.groupBy("band").agg(F.sum("n").alias("in_band")).select(
        "band", F.coalesce(F.sum("in_band").over(before.orderBy(F.desc("band"))), F.lit(0)).alias("above_band"), F.sum("in_band").over(Window.partitionBy()).alias("all_fit")
    )
    above = F.coalesce(F.sum("n").over(before.partitionBy("band").orderBy(F.desc("score"))), F.lit(0))
    places = at_score.withColumn("above", above).join(bands, "band").select("score", (F.col("above") + F.col("above_band")).alias("above"), F.floor(F.col("all_fit") * percent / 100).alias("drawn"))
    place = F.col("above") + F.row_number().over(Window.partitionBy("score", fit).orderBy("id"))
    return scored.join(places, "score", "left").select(
        F.col("id").alias(id_col), "n_words", "n_features", "weight", "score", F.when(fit & (place <= F.col("drawn")), place).alias("rank")
    )

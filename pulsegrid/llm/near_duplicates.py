"""Near-duplicate documents by SetSketch registers, banding and exact confirmation.

A document is the set of its five-word shingles. A sketch keeps, for each of 128
registers, the smallest of exponentially distributed marks that the shingles leave
there, on a logarithmic scale and truncated to 16 bits. Sketches of unions are register
maxima, and equal registers are about as frequent as shared shingles, so documents that
agree in all registers of a band become candidates. A likelihood estimate over all
registers drops hopeless candidates; the others are confirmed on their full sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType
from pyspark.sql.window import Window

from pulsegrid.llm.components import components
from pulsegrid.llm.storage import settled
from pulsegrid.llm.textbatch import NOT_SPACE, Texts, mix, run_hashes, slices, words

SHINGLE_WORDS = 5
#: Two documents are linked from this share of common shingles on, in percent.
LEAST_SHARED = 75
REGISTERS = 128
#: 32 bands of 4 registers miss a pair at a similarity of 0.75 once in 200,000 times.
BAND = 4
#: Sketch scale: base of the logarithm, rate of the marks, largest register.
BASE, RATE, TOP = 1.001, 20.0, 65535
#: Candidates estimated below this are dropped: 4.4 standard errors under the threshold.
LEAST_ESTIMATE = 0.58


def shingles(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes, and the text of each, in order of text and hash.

    A text of one to four words has its whole sequence as its only shingle.
    """
    w = words(texts, NOT_SPACE)
    runs = run_hashes(w.hash, SHINGLE_WORDS)
    inside = w.text[: len(runs)] == w.text[len(w.text) - len(runs) :]
    text, value = w.text[: len(runs)][inside], runs[inside]
    first = np.cumsum(w.per_text) - w.per_text
    for n in range(1, SHINGLE_WORDS):
        short = np.flatnonzero(w.per_text == n)
        if len(short):
            text = np.concatenate([text, short])
            value = np.concatenate([value, run_hashes(w.hash, n)[first[short]]])
    order = np.lexsort((value, text))
    text, value = text[order], value[order]
    new = np.ones(len(text), bool)
    new[1:] = (text[1:] != text[:-1]) | (value[1:] != value[:-1])
    return text[new], value[new]


def registers(text: np.ndarray, value: np.ndarray, n_texts: int) -> np.ndarray:
    """SetSketch of each text: one row of 16-bit registers.

    Each shingle leaves its marks in ascending order, one register after another, and
    stops as soon as a mark exceeds all minima of its text.
    """
    marks = np.full((n_texts, REGISTERS), np.inf)
    limit = np.full(n_texts, np.inf)
    at, state, mark = text, mix(value), np.zeros(len(text))
    place, stride = (state >> np.uint64(8)) % np.uint64(REGISTERS), (state >> np.uint64(20)) | np.uint64(1)
    for k in range(REGISTERS):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        mark = mark - np.log(((state >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)) / (RATE * (REGISTERS - k))
        live = mark < limit[at]
        at, state, mark, place, stride = at[live], state[live], mark[live], place[live], stride[live]
        if not len(at):
            break
        np.minimum.at(marks.reshape(-1), at * REGISTERS + place.astype(np.int64), mark)
        place = (place + stride) % np.uint64(REGISTERS)
        limit = marks.max(1)
    with np.errstate(divide="ignore"):
        return np.clip(np.floor(1 - np.log(marks) / np.log(BASE)), 0, TOP).astype("<u2")


def estimate(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity of each pair, given both sketches and set sizes."""
    u, v = n_a / (n_a + n_b), n_b / (n_a + n_b)
    more, less = (a > b).sum(1), (a < b).sum(1)
    same = a.shape[1] - more - less
    best, at = np.full(len(a), -np.inf), np.zeros(len(a))

    def chance(x):
        return -np.log1p(-np.clip(x, 0, 1) * (BASE - 1) / BASE) / np.log(BASE)

    for share in np.linspace(0, 1, 101):
        p, q = np.maximum(chance(u - v * share), 1e-9), np.maximum(chance(v - u * share), 1e-9)
        fit = more * np.log(p) + less * np.log(q) + same * np.log(np.maximum(1 - p - q, 1e-9))
        fit[share > np.minimum(u / v, v / u) + 0.01] = -np.inf
        at[fit > best], best = share, np.maximum(fit, best)
    return at


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            n = len(texts)
            text, value = shingles(texts)
            size = np.bincount(text, minlength=n)
            sums = np.zeros((2, len(text) + 1), np.uint64)
            np.cumsum(mix(value), out=sums[0, 1:])
            np.cumsum(mix(value ^ np.uint64(0xA5A5A5A55A5A5A5A)), out=sums[1, 1:])
            ends = np.cumsum(size)
            whole = (sums[:, ends] - sums[:, ends - size]).T.astype("<u8")
            rows = registers(text, value, n)
            bands = np.ascontiguousarray(rows).view("<u8").copy()
            bands = mix(bands + mix(np.arange(bands.shape[1], dtype=np.uint64) + np.uint64(1)))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).slice(texts.first, n),
                    pa.array(size, pa.int64()),
                    pa.array([x.tobytes() for x in whole], pa.binary()),
                    pa.array([x.tobytes() for x in rows], pa.binary()),
                    pa.ListArray.from_arrays(np.arange(0, bands.size + 1, bands.shape[1], dtype=np.int32), pa.array(bands.reshape(-1).view(np.int64))),
                ],
                ["id", "n_shingles", "set_hash", "registers", "bands"],
            )


@F.arrow_udf(DoubleType())
def _estimated(a: pa.Array, b: pa.Array, n_a: pa.Array, n_b: pa.Array) -> pa.Array:
    table = [np.frombuffer(b"".join(x.to_pylist()), "<u2").reshape(len(x), REGISTERS) for x in (a, b)]
    return pa.array(estimate(*table, n_a.to_numpy(), n_b.to_numpy()))


@F.arrow_udf(BooleanType())
def _shared_enough(a: pa.Array, b: pa.Array) -> pa.Array:
    """Whether both texts' full sets share enough shingles."""
    out = np.zeros(len(a), bool)
    step = 64
    for first in range(0, len(a), step):
        left, right = ([shingles(t) for x in column.slice(first, step) for t in slices(pa.array([x.as_py()]))] for column in (a, b))
        for k, ((_, x), (_, y)) in enumerate(zip(left, right, strict=True)):
            common = len(np.intersect1d(x, y, assume_unique=True))
            out[first + k] = common > 0 and 100 * common >= LEAST_SHARED * (len(x) + len(y) - common)
    return pa.array(out)


def _likely(pairs: DataFrame, sketches: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that may be linked by their sizes and sketches, with the estimate."""
    side = sketches.select("id", "n_shingles", "registers")
    return settled(
        pairs.join(side.toDF("a", "n_a", "registers_a"), "a").join(side.toDF("b", "n_b", "registers_b"), "b")
        .where(F.least("n_a", "n_b") * 100 >= F.greatest("n_a", "n_b") * LEAST_SHARED)
        .select("a", "b", _estimated("registers_a", "registers_b", "n_a", "n_b").alias("estimate"))
        .where(F.col("estimate") >= LEAST_ESTIMATE).distinct()
    )


def _only(texts: DataFrame, ids: DataFrame) -> DataFrame:
    """The texts of ``ids``. Spark knows the size of the written ids, and broadcasts few of them."""
    return texts.join(settled(ids.distinct()), "id", "left_semi")


def _confirmed(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b) that are linked, judged on both full texts."""
    texts = _only(texts, pairs.select(F.col("a").alias("id")).union(pairs.select("b")))
    return settled(
        pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
        .where(_shared_enough("text_a", "text_b")).select("a", "b").distinct()
    )


def _followed(links: DataFrame) -> DataFrame:
    """Where each document's one link (a, b) and then that of b lead: part of its component."""
    return links.join(links.toDF("b", "c"), "b", "left").select(F.col("a").alias("node"), F.coalesce("c", "b").alias("component"))


def _across(pairs: DataFrame, parts: DataFrame) -> DataFrame:
    """Those of ``pairs`` whose ends lie in different components so far."""
    part = lambda end: parts.select(F.col("node").alias(end), F.col("component").alias(f"part_{end}"))
    joined = pairs.join(part("a"), "a", "left").join(part("b"), "b", "left")
    return joined.where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b")


def _shingle_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in slices(batch.column(1)):
            text, value = shingles(texts)
            size = np.bincount(text, minlength=len(texts))
            for k in range(0, len(text), 100_000):
                own = text[k : k + 100_000]
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(own + texts.first)), pa.array(size[own]), pa.array(value[k : k + 100_000].view(np.int64))], ["id", "n", "shingle"])


def _sharing_rare(texts: DataFrame, parts: DataFrame) -> DataFrame:
    """All pairs (a, b) across ``parts`` that can be linked: they share one of their rarest shingles.

    Shingles are ordered by the documents that have them, the rarest first. From the first
    one that two sets share, the rest of either bounds what they can have in common. So a
    document with many shingles of its own meets nobody over the common ones behind them.
    """
    id_type = texts.schema["id"].dataType.simpleString()
    rows = settled(_only(texts, parts.select("id")).mapInArrow(_shingle_rows, f"id {id_type}, n long, shingle long"))
    ranked = rows.join(rows.groupBy("shingle").agg(F.count("*").alias("documents"), F.min("n").alias("least_n")), "shingle").withColumn(
        "rest", F.col("n") + 1 - F.row_number().over(Window.partitionBy("id").orderBy("documents", "shingle"))
    )

    def enough(common, n_a, n_b):
        return common * (100 + LEAST_SHARED) >= (F.col(n_a) + F.col(n_b)) * LEAST_SHARED

    rare = settled(ranked.where("documents > 1").where(enough(F.col("rest"), "n", "least_n")).join(parts, "id"))
    met = rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    rare = rare.join(met, "shingle", "left_semi").select("shingle", "id", "n", "rest", "component")
    return (
        rare.toDF("shingle", "a", "n_a", "rest_a", "part_a").join(rare.toDF("shingle", "b", "n_b", "rest_b", "part_b"), "shingle")
        .where("a > b and part_a != part_b").where(enough(F.least("rest_a", "rest_b"), "n_a", "n_b"))
        .select("a", "b").distinct()
    )


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Classes of near-duplicate documents: id, n_shingles, component_id and kept.

    Documents are linked when they share at least 75 % of the union of their shingles;
    ``component_id`` is the smallest id that links reach, and only that document is
    ``kept``. Null and blank texts have no shingles and are linked with nothing. Rows that
    repeat an id are one document, which is linked by any of its texts and has the size of
    its largest set. Rows without an id stay, each alone.

    Equal sets are merged before any pair is formed. Within a band's bucket, all documents
    are first compared with the one that meets most others in all its buckets, as the
    original of many copies does: each document with its likeliest such partner, then with
    those that are in other components still. Where a
    bucket keeps several components, its documents are compared across them by their
    rarest shingles. So neither a group of near copies nor the documents around a common
    passage are paired all with all, and no link between components is missed.
    """
    texts = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    sketches = settled(texts.mapInArrow(_sketches, f"id {id_type}, n_shingles long, set_hash binary, registers binary, bands array<long>"))
    filled = sketches.where("n_shingles > 0")
    copies = filled.groupBy("n_shingles", "set_hash").agg(F.min("id").alias("first"))
    same = settled(filled.select("id", "n_shingles", "set_hash").join(copies, ["n_shingles", "set_hash"]).select("id", "first"))
    distinct = sketches.join(copies.withColumnRenamed("first", "id"), ["id", "n_shingles", "set_hash"], "left_semi")

    member = distinct.select("id", F.explode("bands").alias("bucket"))
    sizes = member.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    member = settled(member.join(sizes, "bucket"))
    central = member.join(member.groupBy("id").agg(F.sum("size").alias("company")), "id")
    hubs = central.groupBy("bucket").agg(F.max_by("id", F.struct("company", "id")).alias("hub"))
    shared = settled(member.join(hubs, "bucket"))
    near = _likely(shared.where("id != hub").select(F.greatest("id", "hub").alias("a"), F.least("id", "hub").alias("b")).distinct(), distinct)
    links = _confirmed(near.groupBy("a").agg(F.max_by("b", F.struct("estimate", "b")).alias("b")), texts)
    joined = components(links.union(_confirmed(_across(near, _followed(links)), texts)))

    parts = shared.where("size > 2").join(joined.withColumnRenamed("node", "id"), "id", "left").withColumn("component", F.coalesce("component", "id"))
    split = parts.groupBy("bucket").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high").select("bucket")
    rest = settled(parts.join(split, "bucket", "left_semi").select("id", "component").distinct())
    links = joined.toDF("a", "b").union(_confirmed(_likely(_sharing_rare(texts, rest), distinct).select("a", "b"), texts))
    owner = same.groupBy("id").agg(F.min("first").alias("first"), F.collect_set("first").alias("all"))
    links = links.union(owner.where(F.size("all") > 1).select("first", F.explode("all")))

    first = components(links).select(F.col("node").alias("first"), "component")
    classes = owner.join(first, "first", "left").select("id", F.coalesce("component", "first").alias("component_id"))
    sizes = sketches.groupBy("id").agg(F.max("n_shingles").alias("n_shingles"))
    found = sizes.join(classes, "id", "left").withColumn("component_id", F.coalesce("component_id", "id"))
    alone = docs.where(F.col(id_col).isNull()).select(F.col(id_col).alias("id"), F.lit(0).cast("long").alias("n_shingles"), F.col(id_col).alias("component_id"))
    return found.unionByName(alone).select(F.col("id").alias(id_col), "n_shingles", "component_id", F.col("id").eqNullSafe(F.col("component_id")).alias("kept"))

"""Compact codes for vectors: each part of a vector becomes the index of its nearest codebook entry.

Codebooks are learned by Lloyd's rounds over cover trees. A tree holds one part of some
thousand vectors. Each node covers its points within a radius around its centre; its
children lie more than half that radius apart and cover all of them within half of it.
Where the entry nearest to a centre is nearer than the next by over twice the radius, it is
the nearest to all of the node's points: they are assigned at once, and their sum comes
from cumulative sums. Only other nodes are opened, down to a few points that are compared
one by one.

All values are whole numbers, so the result depends on neither the order nor the
partitions of the vectors.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pulsegrid.llm.storage import settled

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components are multiplied by this and rounded down.
SCALE = 256
#: Largest size of a scaled component; larger ones count as this, so that squares stay exact.
LARGEST = 1 << 27
#: Vectors in one tree, and points of a node that are compared one by one instead of being split.
TREE_VECTORS, FEW_POINTS = 8192, 32
_NODE = np.dtype([("start", "<u2"), ("size", "<u2"), ("centre", "<u2"), ("child", "<u2"), ("children", "<u2"), ("radius", "<f4")])


@dataclass
class CoverTree:
    """``order`` lists the points so that each node's lie together; nodes come level by level, the root first."""

    order: np.ndarray
    nodes: np.ndarray


def squared(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return ((a - b) ** 2).sum(-1)


def all_squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of each point to each entry, exactly."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if points.shape[1] * int(largest) ** 2 >= 1 << 50:
        return squared(points[:, None], entries[None])
    # Every term and sum is a whole number that a double holds exactly.
    a, b = points.astype(np.float64), entries.astype(np.float64)
    return (a * a).sum(1)[:, None] + (b * b).sum(1) - 2 * (a @ b.T)


def build_tree(points: np.ndarray) -> CoverTree:
    """A cover tree of whole-number points. All nodes of a level are split at the same time."""
    order = np.arange(len(points))
    start, size, centre = np.zeros(1, np.int64), np.array([len(points)]), np.zeros(1, np.int64)
    distance = squared(points, points[0])
    levels, n_nodes = [], 1
    while len(start):
        node = np.repeat(np.arange(len(start)), size)
        place = np.arange(len(node)) - np.repeat(np.cumsum(size) - size, size) + start[node]
        radius = np.maximum.reduceat(distance[order[place]], np.cumsum(size) - size)
        level = np.zeros(len(start), _NODE)
        level["start"], level["size"], level["centre"] = start, size, centre
        level["radius"] = np.nextafter(np.sqrt(radius).astype(np.float32), np.float32(np.inf)) * (radius > 0)
        levels.append(level)

        opened = (radius > 0) & (size > FEW_POINTS)
        inside = opened[node]
        node, place = node[inside], place[inside]
        point = order[place]
        # The centre covers what lies within half the radius. Then each node's first point
        # left becomes the centre of another child, until no point is left.
        turn, own = np.zeros(len(point), np.int64), centre[node]
        left = np.flatnonzero(4 * distance[point] > radius[node])
        k = 0
        while len(left):
            k += 1
            first = np.append(True, node[left[1:]] != node[left[:-1]])
            chosen = point[left[first]][np.cumsum(first) - 1]
            gap = squared(points[point[left]], points[chosen])
            near = 4 * gap <= radius[node[left]]
            covered = left[near]
            turn[covered], own[covered], distance[point[covered]] = k, chosen[near], gap[near]
            left = left[~near]
        sorted_ = np.lexsort((turn, node))
        order[place] = point[sorted_]
        node, turn, own = node[sorted_], turn[sorted_], own[sorted_]
        new = np.flatnonzero(np.append(np.ones(min(len(node), 1), bool), (node[1:] != node[:-1]) | (turn[1:] != turn[:-1])))
        start, size, centre = place[new], np.diff(np.append(new, len(node))), own[new]
        level["children"] = np.bincount(node[new], minlength=len(level))
        level["child"] = n_nodes + np.cumsum(level["children"], dtype=np.int64) - level["children"]
        n_nodes += len(new)
    return CoverTree(order, np.concatenate(levels))


def assign(tree: CoverTree, points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each point's nearest entry (the first of equally near ones), and the sum and number of points of each entry."""
    ordered = points[tree.order]
    cumulative = np.concatenate([np.zeros((1, points.shape[1]), np.int64), np.cumsum(ordered, axis=0)])
    sums, counts, found = np.zeros_like(entries), np.zeros(len(entries), np.int64), np.zeros(len(points), np.int64)

    def settle(start: np.ndarray, size: np.ndarray, entry: np.ndarray) -> None:
        np.add.at(sums, entry, cumulative[start + size] - cumulative[start])
        np.add.at(counts, entry, size)
        spread = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
        found[tree.order[np.repeat(start, size) + spread]] = np.repeat(entry, size)

    nodes = tree.nodes[:1]
    while len(nodes):
        start, size = nodes["start"].astype(np.int64), nodes["size"].astype(np.int64)
        gaps = all_squared(points[nodes["centre"]], entries)
        nearest, each = gaps.argmin(1), np.arange(len(gaps))
        least = np.sqrt(gaps[each, nearest].astype(np.float64))
        gaps[each, nearest] = np.iinfo(np.int64).max
        next_ = np.sqrt(gaps.min(1).astype(np.float64))
        sure = (nodes["radius"] == 0) | ((next_ - least) * (1 - 1e-9) > 2.0 * nodes["radius"] + 1e-9 * next_)
        settle(start[sure], size[sure], nearest[sure])

        few = ~sure & (nodes["children"] == 0)
        single = np.repeat(start[few], size[few]) + np.arange(size[few].sum()) - np.repeat(np.cumsum(size[few]) - size[few], size[few])
        settle(single, np.ones(len(single), np.int64), all_squared(ordered[single], entries).argmin(1))

        rest = nodes[~sure & ~few]
        n = rest["children"].astype(np.int64)
        nodes = tree.nodes[np.repeat(rest["child"].astype(np.int64), n) + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)]
    return found, sums, counts


def _scaled(column: pa.Array) -> np.ndarray:
    """Vectors of equal length as rows of whole numbers."""
    values = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(column), -1)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _one_list(column: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(column)], pa.int32()), column)


def _forest(parts: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for first in range(0, whole.num_rows, TREE_VECTORS):
                batch = whole.slice(first, TREE_VECTORS)
                vectors = _scaled(batch.column(0))
                trees = [build_tree(part) for part in np.split(vectors, parts, axis=1)]
                columns = [
                    *(_one_list(c) for c in batch.columns[1:]),
                    pa.array([vectors.astype("<i4").tobytes()], pa.binary()),
                    pa.array([[t.order.astype("<u2").tobytes() for t in trees]], pa.list_(pa.binary())),
                    pa.array([[t.nodes.tobytes() for t in trees]], pa.list_(pa.binary())),
                ]
                yield pa.RecordBatch.from_arrays(columns, [*batch.schema.names[1:], "vectors", "orders", "nodes"])

    return build


def _parts_of(vectors: bytes, orders: Sequence[bytes], nodes: Sequence[bytes]) -> Iterator[tuple[CoverTree, np.ndarray]]:
    rows = np.frombuffer(vectors, "<i4").astype(np.int64).reshape(len(orders[0]) // 2, -1)
    for part, order, own in zip(np.split(rows, len(orders), axis=1), orders, nodes, strict=True):
        yield CoverTree(np.frombuffer(order, "<u2").astype(np.int64), np.frombuffer(own, _NODE)), part


def _moved(forest: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """The codebooks (part, entry, component) after one of Lloyd's rounds; entries without points stay."""
    shared = forest.sparkSession.sparkContext.broadcast(codebooks)

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = shared.value
        sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
        for batch in batches:
            for row in batch.to_pylist():
                for k, (tree, points) in enumerate(_parts_of(**row)):
                    _, own_sums, own_counts = assign(tree, points, books[k])
                    sums[k] += own_sums
                    counts[k] += own_counts
        each = np.repeat(counts.reshape(-1), books.shape[2])
        used = np.flatnonzero(each)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(sums.reshape(-1)[used]), pa.array(each[used])], ["place", "total", "n"])

    totals = forest.select("vectors", "orders", "nodes").mapInArrow(gather, "place long, total long, n long")
    moved = codebooks.copy()
    for row in totals.groupBy("place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n")).collect():
        moved.reshape(-1)[row["place"]] = int(row["total"]) // row["n"]
    return moved


def compressed(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", carry: Sequence[str] = (), parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS
) -> tuple[DataFrame, np.ndarray]:
    """Each vector's id, the columns ``carry``, its code (one byte a part) and error, and the codebooks.

    Vectors that are null or hold a null, NaN or infinite component are left out. The
    codebooks start as the parts of the vectors with the smallest ids, and have fewer
    entries where there are fewer vectors. The error is the squared distance between the
    scaled vector and its entries. An empty table gives an empty result and empty codebooks.

    Vectors must have one length that ``parts`` divides; others raise an error. Repeated
    vectors are points like any other, and those of one tree share a node.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte for each part, so 1 to 256 entries")
    vector = F.col(vector_col)
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(vector.isNotNull() & finite)
    named = kept.select(vector.alias("vector"), F.col(id_col).alias("id"), *(F.col(c).alias(f"carried_{k}") for k, c in enumerate(carry)))
    firsts = settled(named.select("id", "vector").orderBy("id", F.col("vector").cast("array<double>")).limit(entries)).collect()
    length = len(min(firsts, key=lambda r: (r["id"] is not None, r["id"]))["vector"]) if firsts else parts
    if not length or length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    checked = named.withColumn("vector", F.when(F.size("vector") == length, F.col("vector")).otherwise(F.raise_error(F.lit(f"a vector has not {length} components"))))

    out = StructType([named.schema[c] for c in named.columns[1:]])
    lists = ", ".join(f"{f.name} array<{f.dataType.simpleString()}>" for f in out)
    forest = settled(checked.mapInArrow(_forest(parts), f"{lists}, vectors binary, orders array<binary>, nodes array<binary>"))
    firsts.sort(key=lambda r: (r["id"] is not None, r["id"]))
    start = _scaled(pa.array([r["vector"] for r in firsts], pa.list_(pa.float64()))) if firsts else np.zeros((0, length), np.int64)
    codebooks = np.ascontiguousarray(start.reshape(len(firsts), parts, length // parts).swapaxes(0, 1))
    for _ in range(rounds if firsts else 0):
        codebooks = _moved(forest, codebooks)
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                row = batch.slice(k, 1)
                codes, errors = [], 0
                stored = {name: row.column(name)[0].as_py() for name in ("vectors", "orders", "nodes")}
                for book, (tree, points) in zip(shared.value, _parts_of(**stored), strict=True):
                    found, _, _ = assign(tree, points, book)
                    codes.append(found.astype(np.uint8))
                    errors = errors + squared(points, book[found])
                code = [x.tobytes() for x in np.stack(codes, 1)]
                yield pa.RecordBatch.from_arrays([*(row.column(f.name).flatten() for f in out), pa.array(code, pa.binary()), pa.array(errors)], [*out.names, "code", "error"])

    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in out)
    coded = forest.mapInArrow(encode, f"{fields}, code binary, error long")
    return coded.toDF(id_col, *carry, "code", "error"), codebooks

"""Removal of byte strings that an earlier document has, by sorting sampled suffixes.

Any 50 consecutive bytes contain an anchor: the leftmost 20-byte string with the least
hash. Equal strings have equal anchors at the same place, so only suffixes at anchors that
several documents share need to be compared. Each comes with its context, the bytes that
strings around this anchor can reach. Suffixes are sorted deep and shallow: a multikey
quicksort on eight-byte characters to a depth of 32 bytes, then a blind trie for each group
that still ties. Where two neighbours in this order first differ tells which strings are
equal, and the smallest document that has a string keeps it.

Around the edges of a passage that very many documents share, each has a context of its own.
Contexts of such a crowded anchor are never brought together: each part sends hashes of the
strings instead, every string once with its smallest document, and they are spread by string.

Documents are handled in parts of a few megabytes. What parts tell each other are hashes of
anchors, contexts of the shared ones, and the strings to remove.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.textbatch import BYTE_VALUES, mix, slices

STRING = 50
ANCHOR = 20
#: Anchors among which a string's own is chosen; it begins up to REACH - 1 bytes before it.
REACH = STRING - ANCHOR + 1
#: Bytes of text in a part, and parts whose anchors or contexts one task compares at a time.
PART_BYTES, HASH_PARTS, CONTEXT_PARTS = 3 << 20, 16, 4
SHALLOW_WORDS = 4
#: An anchor found more often than this is crowded.
CROWDED = 10_000
#: Low bits of an anchor's hash that make room for how often a part has it.
COUNT_BITS = np.uint64(6)
MESSAGE = "part int, bucket int, content binary"


def among(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is in ``known``, which is sorted."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


class Part:
    """The texts of one part in a fixed order, their anchors and the strings around each."""

    def __init__(self, table: pa.Table):
        order = [("id", "ascending"), ("text", "ascending")]
        self.table = table.select(["id", "text"]).sort_by(order).combine_chunks()
        texts = next(slices(self.table["text"], 1 << 62), None)
        self.data = texts.data if texts else np.zeros(0, np.uint8)
        self.starts, self.ends = (texts.starts, texts.ends) if texts else (np.zeros(0, np.int64),) * 2
        # A document without an id comes after all others.
        self.ids = self.table["id"].cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()
        self.at, self.low, self.high, self.hash = self._anchors()
        self.doc = np.searchsorted(self.ends, self.at, "right")

    def _anchors(self) -> tuple[np.ndarray, ...]:
        """Anchor positions, first and last start of the strings that have each, and its hash."""
        last = self.ends - STRING
        if not len(last) or last.max(initial=-1) < 0 or not (last >= self.starts).any():
            self.pieces = np.zeros(0, np.uint64)
            return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
        odd = np.uint64(0x9E3779B97F4A7C15)
        value, size = BYTE_VALUES[self.data], 1
        joined = None
        for bit in (4, 16):  # 20 = 4 + 16: double up to each, then put the two together
            while size < bit:
                value = (value[:-size] * odd) ^ (value[size:] + (value[:-size] >> np.uint64(31)))
                size *= 2
            joined = value if joined is None else value[: len(self.data) - ANCHOR + 1] * odd ^ joined[16:]
        self.pieces = least = mix(joined)
        at, size = np.arange(len(least), dtype=np.int32), 1
        while size < REACH:
            step = min(size, REACH - size)
            less = least[step:] < least[:-step]
            at = np.where(less, at[step:], at[:-step])
            least = np.minimum(least[step:], least[:-step])
            size += step
        inside = np.zeros(len(self.data) + 1, np.int8)
        long = last >= self.starts
        np.add.at(inside, self.starts[long], 1)
        np.add.at(inside, last[long] + 1, -1)
        start = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
        anchor = at[start]
        new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
        end = np.append(new[1:], len(start)) - 1
        return anchor[new].astype(np.int64), start[new], start[end], self.pieces[anchor[new]] >> COUNT_BITS << COUNT_BITS

    def counted(self) -> np.ndarray:
        """The hash of each anchor; its low bits tell if several documents have it, and twice the logarithm of its places, rounded up."""
        order = np.lexsort((self.doc, self.hash))
        value, doc = self.hash[order], self.doc[order]
        new = np.ones(len(order), bool)
        new[1:] = value[1:] != value[:-1]
        first = np.flatnonzero(new)
        end = np.append(first[1:], len(order))[: len(first)]
        places = np.ceil(np.log2(end - first)).astype(np.uint64)
        return value[first] | places << np.uint64(1) | (doc[end - 1] != doc[first]).astype(np.uint64)

    def shared(self, repeated: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Anchors with a repeated hash: those to compare elsewhere, and copies within the part.

        A copy has the same strings around it as the anchor of a smaller document here.
        """
        chosen = np.flatnonzero(among(self.hash, repeated))
        right, left = self.contexts(chosen)
        whole = np.concatenate([right, left, (self.at - self.low)[chosen, None].astype(np.uint8), (self.high - self.low)[chosen, None].astype(np.uint8)], 1)
        key = mix(np.pad(whole, ((0, 0), (0, -whole.shape[1] % 8))).view(np.uint64) + np.arange(-(-whole.shape[1] // 8), dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        key = np.add.reduce(key * (np.arange(key.shape[1], dtype=np.uint64) * np.uint64(2) + np.uint64(1)), 1)
        order = np.lexsort((chosen, self.ids[self.doc[chosen]], key))
        same = np.zeros(len(order), bool)
        same[1:] = (key[order][1:] == key[order][:-1]) & (whole[order][1:] == whole[order][:-1]).all(1)
        first = np.maximum.accumulate(np.where(same, 0, np.arange(len(order)))) if len(order) else order
        owner = self.ids[self.doc[chosen[order]]]
        copy = owner > owner[first]
        return np.sort(chosen[order[~copy]]), chosen[order[copy]]

    def compared(self, known: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Anchors to compare by context, those to compare by string, and copies within the part."""
        chosen, copies = self.shared(known >> COUNT_BITS << COUNT_BITS)
        crowded = among(self.hash[chosen], known[known & np.uint64(1) > 0] - np.uint64(1))
        return chosen[~crowded], chosen[crowded], copies

    def strings(self, chosen: np.ndarray) -> np.ndarray:
        """Every string around the anchors, by the hashes of the anchor and of all its bytes."""
        n = self.high[chosen] - self.low[chosen] + 1
        at = np.repeat(self.low[chosen] - np.cumsum(n) + n, n) + np.arange(n.sum())
        rows = np.zeros(len(at), HELD)
        rows["anchor"], rows["id"], rows["at"] = np.repeat(self.hash[chosen], n), np.repeat(self.ids[self.doc[chosen]], n), at
        rows["string"] = mix(self.pieces[at] + mix(self.pieces[at + ANCHOR] + mix(self.pieces[at + STRING - ANCHOR])))
        return rows

    def contexts(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Bytes from each anchor on and, backwards, before it, as far as its strings reach."""
        padded = np.concatenate([np.zeros(REACH, np.uint8), self.data, np.zeros(STRING, np.uint8)])
        at = self.at[chosen, None]
        ahead, back = np.arange(STRING), np.arange(1, REACH)
        right = padded[at + REACH + ahead] * (at + ahead < self.high[chosen, None] + STRING)
        left = padded[at + REACH - back] * (at - back >= self.low[chosen, None])
        return right, left


def ordered(strings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of equally long byte strings, and how many bytes each has in common with the one before."""
    n, width = strings.shape
    padded = np.pad(strings, ((0, 0), (0, -width % 8)))
    words = padded.view(">u8").astype(np.uint64)
    order = np.argsort(words[:, 0], kind="stable")
    group = np.concatenate([[0], np.cumsum(np.diff(words[order, 0]) != 0)])[:n]
    for k in range(1, min(SHALLOW_WORDS, words.shape[1])):
        tied = np.zeros(n, bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        open_ = np.flatnonzero(tied)
        order[open_] = order[open_][np.lexsort((words[order[open_], k], group[open_]))]
        value = words[order, k]
        group = np.concatenate([[0], np.cumsum((np.diff(group) != 0) | (np.diff(value) != 0))])[:n]
    if words.shape[1] > SHALLOW_WORDS and n:
        deep = padded[:, SHALLOW_WORDS * 8 :]
        differs = np.zeros(n, bool)
        differs[1:] = (group[1:] == group[:-1]) & (deep[order[1:]] != deep[order[:-1]]).any(1)
        first = np.searchsorted(group, np.unique(group[differs]))
        end = np.searchsorted(group, group[first], "right")
        for low, high in zip(first, end, strict=True):
            tied = order[low:high].copy()
            order[low:high] = tied[blind_trie_order([deep[k].tobytes() for k in tied])]
    common = np.zeros(n, np.int64)
    unlike = strings[order[1:]] != strings[order[:-1]]
    common[1:] = np.where(unlike.any(1), unlike.argmax(1), width) if n > 1 else 0
    return order, common


def blind_trie_order(strings: list[bytes]) -> list[int]:
    """Sort equally long strings by a trie whose nodes hold only the bit where branches part.

    A string first goes down without comparing what nodes skip; one comparison with the leaf
    it meets then tells where it really belongs.
    """
    keys = [int.from_bytes(s, "big") for s in strings]
    leaves: dict[int, list[int]] = {keys[0]: [0]}
    root: int | list = keys[0]
    for k, key in enumerate(keys[1:], 1):
        if key in leaves:
            leaves[key].append(k)
            continue
        leaves[key] = [k]
        node = root
        while isinstance(node, list):
            node = node[1 + (key >> node[0] & 1)]
        parting = (key ^ node).bit_length() - 1
        above, node = None, root
        while isinstance(node, list) and node[0] > parting:
            above, node = node, node[1 + (key >> node[0] & 1)]
        branch = [parting, node, key] if key >> parting & 1 else [parting, key, node]
        if above is None:
            root = branch
        else:
            above[1 + (key >> above[0] & 1)] = branch
    out, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if isinstance(node, list):
            waiting += [node[2], node[1]]
        else:
            out += leaves[node]
    return out


def _messages(part: np.ndarray | int, bucket: np.ndarray | int, content: list[bytes]) -> pa.Table:
    fill = lambda x: pa.array(np.broadcast_to(np.asarray(x, np.int32), len(content)))
    return pa.table({"part": fill(part), "bucket": fill(bucket), "content": pa.array(content, pa.binary())})


def _split(bucket: np.ndarray, n: int) -> Iterator[tuple[int, np.ndarray]]:
    """The rows of each bucket that has any."""
    order = np.argsort(bucket, kind="stable")
    edges = np.searchsorted(bucket[order], np.arange(n + 1))
    for k in np.flatnonzero(np.diff(edges)):
        yield int(k), order[edges[k] : edges[k + 1]]


CONTEXT = np.dtype([("id", "<i8"), ("at", "<u4"), ("before", "u1"), ("strings", "u1"), ("right", "u1", STRING), ("left", "u1", REACH - 1)])
REMOVED = np.dtype([("at", "<u4"), ("strings", "<u4")])
HELD = np.dtype([("anchor", "<u8"), ("string", "<u8"), ("id", "<i8"), ("at", "<u4")])


def _pack(rows: np.ndarray) -> bytes:
    """Rows of bytes, column by column, compressed."""
    plain = np.ascontiguousarray(rows.view(np.uint8).reshape(len(rows), -1).T).tobytes()
    return len(rows).to_bytes(4, "little") + pa.compress(plain, codec="zstd", asbytes=True)


def _unpack(content: bytes, kind: np.dtype) -> np.ndarray:
    n = int.from_bytes(content[:4], "little")
    plain = pa.decompress(content[4:], decompressed_size=n * kind.itemsize, codec="zstd", asbytes=True)
    return np.ascontiguousarray(np.frombuffer(plain, np.uint8).reshape(-1, n).T).view(kind).reshape(-1)


def _repeated(table: pa.Table, most: int) -> pa.Table:
    """The hashes of a bucket that several documents have, for each part that has them.

    The lowest bit tells whether there are more than ``most`` places with it.
    """
    parts = [np.frombuffer(x.as_py(), "<u8") for x in table["content"]]
    every = np.sort(np.concatenate(parts))
    anchor = every >> COUNT_BITS
    new = np.flatnonzero(np.concatenate([[True], anchor[1:] != anchor[:-1]]))
    several = np.add.reduceat(np.uint64(1) + (every & np.uint64(1)), new) > 1
    crowded = np.add.reduceat(np.uint64(1) << (every >> np.uint64(1) & np.uint64(31)), new) > most
    twice = anchor[new][several]
    found = twice << COUNT_BITS | crowded[several].astype(np.uint64)
    own = [found[np.searchsorted(twice, x[among(x, twice)])] for x in (part >> COUNT_BITS for part in parts)]
    some = np.array([len(x) > 0 for x in own])
    return _messages(table["part"].to_numpy()[some], 0, [x.tobytes() for x in own if len(x)])


def by_string(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order by string and then document, and where in it the first row with the same string is."""
    order = np.lexsort((rows["id"], rows["anchor"], rows["string"]))
    string, anchor = rows["string"][order], rows["anchor"][order]
    same = np.zeros(len(order), bool)
    same[1:] = (string[1:] == string[:-1]) & (anchor[1:] == anchor[:-1])
    return order, np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))


def _held_before(table: pa.Table) -> pa.Table:
    """Where each part first has those strings of a bucket that a smaller document of another part has."""
    blocks = [_unpack(x.as_py(), HELD) for x in table["content"]]
    rows, part = np.concatenate(blocks), np.repeat(table["part"].to_numpy(), [len(b) for b in blocks])
    order, first = by_string(rows)
    late = order[rows["id"][order] > rows["id"][order[first]]]
    split = list(_split(part[late], int(part.max()) + 1))
    return _messages([p for p, _ in split], 2, [rows["at"][late[own]].tobytes() for _, own in split])


def _compared(table: pa.Table) -> pa.Table:
    """Which strings around the anchors of a bucket a smaller document has, by part."""
    blocks = [_unpack(x.as_py(), CONTEXT) for x in table["content"]]
    rows, part = np.concatenate(blocks), np.repeat(table["part"].to_numpy(), [len(b) for b in blocks])
    removed = np.zeros(len(rows), np.uint32)
    sides = []
    for side in ("right", "left"):
        order, common = ordered(np.ascontiguousarray(rows[side]))
        sides.append((order, common))

    def kinds(side: int, depth: int) -> np.ndarray:
        """A number for each distinct beginning of ``depth`` bytes."""
        order, common = sides[side]
        out = np.empty(len(order), np.int64)
        out[order] = np.cumsum(common < depth) if depth else 0
        return out

    for before in range(REACH):
        has = np.flatnonzero((rows["before"] >= before) & (rows["before"].astype(int) - rows["strings"] <= before))
        if len(has):
            string = kinds(0, STRING - before)[has] * (len(rows) + 1) + kinds(1, before)[has]
            order = np.argsort(string, kind="stable")
            new = np.flatnonzero(np.concatenate([[True], np.diff(string[order]) != 0]))
            least = np.repeat(np.minimum.reduceat(rows["id"][has][order], new), np.diff(np.append(new, len(order))))
            removed[has[order][rows["id"][has][order] > least]] |= np.uint32(1 << before)
    some = np.flatnonzero(removed)
    out = np.zeros(len(some), REMOVED)
    out["at"], out["strings"] = rows["at"][some], removed[some]
    owner = part[some]
    return _messages(np.unique(owner), 1, [_pack(out[owner == p]) for p in np.unique(owner)])


def drop_repeated_bytes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each document's ``n_bytes``, removed ``spans`` (first byte, end) and ``kept`` bytes.

    A byte goes if a 50-byte string over it also starts in a document with a smaller id.
    Strings never cross documents and are judged on the whole input, as UTF-8. Ids are
    integers. Rows with the same id remove nothing from each other, a row without an id
    comes last, and a null text is empty.
    """
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    hash_buckets, context_buckets = -(-parts // HASH_PARTS), -(-parts // CONTEXT_PARTS)
    id_type = docs.schema[id_col].dataType.simpleString()
    texts = docs.select(F.pmod(F.xxhash64(id_col), F.lit(parts)).cast("int").alias("part"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def anchors(table: pa.Table) -> pa.Table:
        part = Part(table)
        value = part.counted()
        split = list(_split(((value >> COUNT_BITS) % np.uint64(hash_buckets)).astype(np.int64), hash_buckets))
        return _messages(table["part"][0].as_py(), [b for b, _ in split], [value[own].tobytes() for _, own in split])

    def known(messages: pa.Table) -> np.ndarray:
        found = [np.frombuffer(x.as_py(), "<u8") for x, kind in zip(messages["content"], messages["bucket"].to_pylist(), strict=True) if kind == 0]
        return np.sort(np.concatenate(found or [np.zeros(0, np.uint64)]))

    def contexts(table: pa.Table, messages: pa.Table) -> pa.Table:
        part = Part(table)
        chosen, crowded, _ = part.compared(known(messages))
        rows = np.zeros(len(chosen), CONTEXT)
        rows["id"], rows["at"] = part.ids[part.doc[chosen]], part.at[chosen]
        rows["before"], rows["strings"] = (part.at - part.low)[chosen], (part.high - part.low)[chosen]
        rows["right"], rows["left"] = part.contexts(chosen)
        split = list(_split((mix(part.hash[chosen]) % np.uint64(context_buckets)).astype(np.int64), context_buckets))
        content = [_pack(rows[own]) for _, own in split]
        strings = part.strings(crowded)
        order, first = by_string(strings)
        strings = strings[order[first == np.arange(len(first))]]
        spread = list(_split((strings["string"] % np.uint64(context_buckets)).astype(np.int64), context_buckets))
        content += [_pack(strings[own]) for _, own in spread]
        return _messages(table["part"][0].as_py() if len(table) else 0, [b for b, _ in split] + [-1 - b for b, _ in spread], content)

    def compared(table: pa.Table) -> pa.Table:
        return _held_before(table) if table["bucket"][0].as_py() < 0 else _compared(table)

    def cut(table: pa.Table, messages: pa.Table) -> pa.Table:
        part = Part(table)
        starts = np.zeros(len(part.data) + 1, bool)
        _, crowded, copies = part.compared(known(messages))
        for k in range(REACH):
            begin = part.low[copies] + k
            starts[begin[begin <= part.high[copies]]] = True
        for x, kind in zip(messages["content"], messages["bucket"].to_pylist(), strict=True):
            if kind == 1:
                rows = _unpack(x.as_py(), REMOVED)
                for before in range(REACH):
                    starts[rows["at"][rows["strings"] >> np.uint32(before) & np.uint32(1) > 0].astype(np.int64) - before] = True
        late = [np.frombuffer(x.as_py(), "<u4") for x, kind in zip(messages["content"], messages["bucket"].to_pylist(), strict=True) if kind == 2]
        strings = part.strings(crowded)
        order, first = by_string(strings)
        strings = strings[order]
        gone = (strings["id"] > strings["id"][first]) | among(strings["at"][first], np.sort(np.concatenate(late or [np.zeros(0, np.uint32)])))
        starts[strings["at"][gone]] = True
        begin = np.flatnonzero(starts)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(begin) > STRING) | np.diff(np.searchsorted(part.ends, begin, "right")).astype(bool)])) if len(begin) else begin
        first, end = begin[new], begin[np.append(new[1:], len(begin)) - 1] + STRING if len(begin) else begin
        gone = np.zeros(len(part.data) + 1, np.int8)
        gone[first] += 1
        np.subtract.at(gone, end, 1)
        left = np.cumsum(gone[:-1], dtype=np.int8) == 0
        kept = np.concatenate([[0], np.cumsum(left)])
        rest = part.data[left].tobytes()
        owner = np.searchsorted(part.ends, first, "right")
        spans = pa.StructArray.from_arrays([pa.array(x - part.starts[owner], pa.int64()) for x in (first, end)], ["first", "end"])
        return pa.table({
            "id": part.table["id"], "n_bytes": pa.array(part.ends - part.starts, pa.int64()),
            "spans": pa.ListArray.from_arrays(np.searchsorted(owner, np.arange(len(part.ids) + 1)).astype(np.int32), spans),
            "kept": pa.array([rest[kept[a] : kept[b]] for a, b in zip(part.starts, part.ends, strict=True)], pa.binary()),
        })

    most = CROWDED
    by_part = texts.groupBy("part")
    repeated = by_part.applyInArrow(anchors, MESSAGE).groupBy("bucket").applyInArrow(lambda table: _repeated(table, most), MESSAGE)
    removed = by_part.cogroup(repeated.groupBy("part")).applyInArrow(contexts, MESSAGE).groupBy("bucket").applyInArrow(compared, MESSAGE)
    done = by_part.cogroup(repeated.union(removed).groupBy("part")).applyInArrow(cut, f"id {id_type}, n_bytes long, spans array<struct<first: long, end: long>>, kept binary")
    return done.withColumnRenamed("id", id_col)

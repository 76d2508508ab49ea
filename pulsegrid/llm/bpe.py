"""Byte-pair encoding with an automaton over tokens, and decoding by its arc labels.

The automaton has a state for each token: the last one read. It starts with the single
bytes, where every arc is open, and each merge ``left + right`` adds a gadget, in order:
the arc from ``left`` to ``right`` closes, and the new token gets the arcs that lead to
``left`` and those that leave ``right`` at that moment. A word's encoding is then the only
path of open arcs whose labels spell the word. A full table of arcs would have the square
of the vocabulary; an arc is therefore worked out from the gadgets when first needed.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from pulsegrid.llm.textbatch import release_memory

#: How byte-level vocabularies split text into words.
WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Most entries in a worker's tables of encoded words, of their endings, and of arcs.
WORDS_KEPT, ENDINGS_KEPT, ARCS_KEPT = 100_000, 100_000, 200_000
#: Longer words, in bytes, are encoded on their own, without a table.
LONG_WORD = 64
#: Texts whose tokens a worker holds before it hands them on.
ROWS_AT_ONCE = 256


def visible_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary.

    Printable Latin-1 characters stand for themselves, all other bytes for the characters
    from U+0100 on, in order.
    """
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + k): b for k, b in enumerate(hidden)}


class TokenAutomaton:
    """Built from the JSON description of a byte-level vocabulary with its merges."""

    def __init__(self, description: str):
        said = json.loads(description)
        stands_for = visible_bytes()
        spell = lambda text: bytes(stands_for[c] for c in text)
        vocabulary = said["model"]["vocab"]
        self.special = {t["content"]: t["id"] for t in said.get("added_tokens", [])}
        self.split = regex.compile("(" + "|".join(regex.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        self.labels = [b""] * (1 + max([*vocabulary.values(), *self.special.values()]))
        for text, token in vocabulary.items():
            if text not in self.special:
                self.labels[token] = spell(text)
        for text, token in self.special.items():
            self.labels[token] = text.encode()
        self.born = [-1] * len(self.labels)
        self.left, self.right = [-1] * len(self.labels), [-1] * len(self.labels)
        self.closed: dict[tuple[int, int], int] = {}
        self.state = {self.labels[vocabulary[c]]: vocabulary[c] for c in stands_for if c in vocabulary}
        for time, pair in enumerate(said["model"]["merges"]):
            self._add_gadget(time, *(vocabulary[x] for x in (pair.split(" ") if isinstance(pair, str) else pair)))
        # Lengths of labels over four bytes by their first four; each token's longest label that begins it.
        lengths: dict[bytes, set[int]] = {}
        self.shorter = [-1] * len(self.labels)
        for label, token in self.state.items():
            if len(label) > 4:
                lengths.setdefault(label[:4], set()).add(len(label))
            self.shorter[token] = next((self.state[label[:n]] for n in range(len(label) - 1, 0, -1) if label[:n] in self.state), -1)
        self.lengths = {start: tuple(sorted(found, reverse=True)) for start, found in lengths.items()}
        self.reach = max(map(len, self.state))
        self.starts: dict[bytes, tuple[int, tuple[int, ...]]] = {}
        self.arcs: dict[int, bool] = {}

    def _add_gadget(self, time: int, left: int, right: int) -> None:
        self.closed.setdefault((left, right), time)
        label = self.labels[left] + self.labels[right]
        if label not in self.state:
            token = self.state[label] = self._named(label)
            self.born[token], self.left[token], self.right[token] = time, left, right

    def _named(self, label: bytes) -> int:
        if not hasattr(self, "_by_label"):
            self._by_label = {x: k for k, x in enumerate(self.labels) if k not in self.special.values()}
        return self._by_label[label]

    def _open(self, a: int, b: int) -> bool:
        """Whether token b may follow token a: follow the copied arc back in time."""
        before, in_turn = len(self.born) * 2, False
        while True:
            closed = self.closed.get((a, b))
            # A merge of equal tokens takes the leftmost two, so a copy of its own right side comes too late.
            if closed is not None and (closed < before or in_turn and closed == before):
                return False
            if self.born[a] < 0 and self.born[b] < 0:
                return True
            if self.born[a] >= self.born[b]:
                before, in_turn, a, b = self.born[a], False, self.right[a], self.left[b] if self.born[a] == self.born[b] else b
            else:
                before, in_turn, b = self.born[b], True, self.left[b]

    def longest(self, word: bytes) -> int:
        """The token with the longest label that begins ``word``."""
        start = word[:4]
        known = self.starts.get(start)
        if known is None:
            if len(self.starts) >= ARCS_KEPT:
                self.starts.clear()
            short = next((self.state[start[:n]] for n in range(len(start), 0, -1) if start[:n] in self.state), None)
            if short is None:
                raise ValueError("the vocabulary lacks a byte of the text")
            known = self.starts[start] = short, self.lengths.get(start, ())
        for n in known[1]:
            if n <= len(word) and (token := self.state.get(word[:n])) is not None:
                return token
        return known[0]

    def leads(self, a: int, b: int) -> bool:
        """Whether the arc from token a to token b is open, from the table if it is there."""
        arc = a << 32 | b
        way = self.arcs.get(arc)
        if way is None:
            if len(self.arcs) >= ARCS_KEPT:
                self.arcs.clear()
            way = self.arcs[arc] = self._open(a, b)
        return way

    def encode(self, word: bytes) -> list[int]:
        """The path that spells ``word``: the longest label first, back where no arc leads on."""
        path: list[int] = []
        at, token, last = 0, -1, -1
        while at < len(word):
            if token < 0:
                token = self.longest(word[at : at + self.reach])
            while token >= 0 and path and not self.leads(last, token):
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                at += len(self.labels[token])
                last, token = token, -1
            else:
                while token < 0:
                    at -= len(self.labels[last])
                    token = self.shorter[path.pop()]
                    last = path[-1] if path else -1
        return path


class EncodedWords(dict):
    """Words to their tokens as little-endian 32-bit numbers, encoded on first use.

    A full table becomes the older one, from which words in use come back.
    """

    def __init__(self, automaton: TokenAutomaton):
        super().__init__()
        self.automaton = automaton
        self.packed = [k.to_bytes(4, "little") for k in range(len(automaton.labels))]
        self.older: dict[str, bytes] = {}
        self.endings: dict[bytes, tuple[int, bytes]] = {}

    def __missing__(self, word: str) -> bytes:
        spelled = word.encode()
        if len(spelled) > LONG_WORD:
            return b"".join(map(self.packed.__getitem__, self.automaton.encode(spelled)))
        found = self.older.get(word)
        if found is None:
            found = self._path(spelled)[1]
        if len(self) >= WORDS_KEPT:
            self.older = dict(self)
            self.clear()
        self[word] = found
        return found

    def _path(self, word: bytes) -> tuple[int, bytes]:
        """The first token of a short word and all of them.

        An ending has one path only. So the word starts with its longest label from which
        an arc leads to the first token of what remains, and common endings are looked up.
        """
        auto = self.automaton
        token = auto.longest(word)
        while True:
            rest = word[len(auto.labels[token]) :]
            if not rest:
                return token, self.packed[token]
            ending = self.endings.get(rest)
            if ending is None:
                if len(self.endings) >= ENDINGS_KEPT:
                    self.endings.clear()
                ending = self.endings[rest] = self._path(rest)
            if auto.leads(token, ending[0]):
                return token, self.packed[token] + ending[1]
            token = auto.shorter[token]


class Codec:
    """Whole texts to token ids and back."""

    def __init__(self, description: str):
        self.automaton = TokenAutomaton(description)
        self.words = EncodedWords(self.automaton)

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers; special tokens in the text are kept whole."""
        if self.automaton.split is None or not any(s in text for s in self.automaton.special):
            return b"".join(map(self.words.__getitem__, WORD.findall(text)))
        parts = self.automaton.split.split(text)
        ids = ([self.automaton.special[x].to_bytes(4, "little")] if k % 2 else map(self.words.__getitem__, WORD.findall(x)) for k, x in enumerate(parts))
        return b"".join(chain.from_iterable(ids))

    def decode(self, ids: bytes) -> bytes:
        """The labels along the path, as UTF-8."""
        return b"".join(map(self.automaton.labels.__getitem__, np.frombuffer(ids, "<u4").tolist()))


_codecs: dict[int, Codec] = {}


def _codec(shared) -> Codec:
    """The worker's codec for a broadcast vocabulary, kept between batches."""
    if shared.value["key"] not in _codecs:
        _codecs.clear()
        _codecs[shared.value["key"]] = Codec(shared.value["description"])
    return _codecs[shared.value["key"]]


def _broadcast(spark: SparkSession, vocabulary_path: str):
    with open(vocabulary_path, encoding="utf-8") as f:
        description = f.read()
    return spark.sparkContext.broadcast({"key": hashlib.sha256(description.encode()).hexdigest(), "description": description})


def encoded(spark: SparkSession, vocabulary_path: str, text: Column) -> Column:
    """Token ids of each text, as little-endian 32-bit numbers in a binary; null has none."""
    shared = _broadcast(spark, vocabulary_path)

    @F.arrow_udf("binary")
    def encode(column: pa.Array) -> pa.Array:
        codec = _codec(shared)
        return pa.array([codec.encode(x.as_py() or "") for x in column], pa.binary())

    return encode(text)


def decoded(spark: SparkSession, vocabulary_path: str, ids: Column) -> Column:
    """The text that encoded ids stand for; null for null."""
    shared = _broadcast(spark, vocabulary_path)

    @F.arrow_udf("string")
    def decode(column: pa.Array) -> pa.Array:
        codec = _codec(shared)
        return pa.array([None if not x.is_valid else codec.decode(x.as_py()).decode("utf-8", "replace") for x in column], pa.string())

    return decode(ids)


def round_trip(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, and as text what these decode to.

    Ids are little-endian 32-bit numbers in a binary. A null text has no tokens and becomes
    empty. Results leave the worker a few rows at a time, so their size does not add up.
    """
    shared = _broadcast(docs.sparkSession, vocabulary_path)
    rows = docs.drop("token_ids") if text_col != "token_ids" else docs
    schema = StructType([*rows.schema.fields, StructField("token_ids", BinaryType())])
    place = rows.columns.index(text_col)

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Codec(shared.value["description"])  # goes with the task, so idle workers hold no tables
        release_memory()
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS_AT_ONCE):
                part = batch.slice(first, ROWS_AT_ONCE)
                ids = [codec.encode(x.as_py() or "") for x in part.column(place)]
                text = pa.array([codec.decode(x).decode("utf-8", "replace") for x in ids], pa.string())
                columns = [text if k == place else part.column(k) for k in range(part.num_columns)]
                yield pa.RecordBatch.from_arrays([*columns, pa.array(ids, pa.binary())], schema.names)
        del codec
        release_memory()

    return rows.mapInArrow(both, schema)

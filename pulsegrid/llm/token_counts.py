"""Token counts of whole texts from a broadcast table of common words and worker caches.

A first pass finds the words that are frequent in the whole corpus: each task counts its
own and passes on only the most common, so no word is ever shuffled per occurrence. Their
token counts form a compact table that every worker starts with. All other words are
encoded by the tokenizer on first sight and cached. The table decides how fast a word is
counted, never its count.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pulsegrid.llm.bpe import WORD

#: Words in the broadcast table, words that a task proposes, words that a worker holds.
TABLE_WORDS, TASK_WORDS, WORKER_WORDS = 20_000, 5_000, 400_000


def _common_in_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[str] = Counter()
    for batch in batches:
        for text in batch.column(0):
            seen.update((text.as_py() or "").split(" "))
            if len(seen) > WORKER_WORDS:
                seen = Counter(dict(seen.most_common(WORKER_WORDS // 4)))
    top = [(w, n) for w, n in seen.most_common(TASK_WORDS) if len(w) <= 64]
    yield pa.RecordBatch.from_arrays([pa.array([w for w, _ in top], pa.string()), pa.array([n for _, n in top], pa.int64())], ["word", "n"])


def common_words(docs: DataFrame, text_col: str = "text") -> list[str]:
    """The most frequent words between spaces in all texts, as the tokenizer meets them."""
    found = docs.select(text_col).mapInArrow(_common_in_task, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))
    words = (" " + r["word"] for r in found.orderBy(F.desc("n"), "word").limit(TABLE_WORDS).collect())
    return [w for w in words if WORD.fullmatch(w)]


class Counts(dict):
    """Token counts of words: the broadcast table, and what this worker has met since."""

    def __init__(self, description: str, table: dict[str, int]):
        super().__init__(table)
        self.table = table
        self.tokenizer = Tokenizer.from_str(description)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None

    def __missing__(self, word: str) -> int:
        """Encode a word on first sight; a full cache first returns to the table.

        Words are encoded one by one: most texts have few new ones, and the tokenizer
        starts its threads anew for each batch of words, however small.
        """
        if len(self) >= WORKER_WORDS:
            self.clear()
            self.update(self.table)
        n = self[word] = len(self.tokenizer.encode(word, add_special_tokens=False).ids)
        return n

    def of(self, text: str) -> int:
        """Tokens of ``text``; special tokens in it count as one, as the tokenizer has it."""
        if self.special is None:
            parts, n = [text], 0
        else:
            parts = self.special.split(text)
            n = len(parts) - 1
        return n + sum(sum(map(self.__getitem__, WORD.findall(part))) for part in parts)


_counts: dict[int, Counts] = {}


def token_counts(docs: DataFrame, vocabulary_path: str, text_col: str = "text") -> Column:
    """A column with the number of tokens of each whole text of ``docs``; null counts as empty."""
    with open(vocabulary_path, encoding="utf-8") as f:
        description = f.read()
    words = common_words(docs, text_col)
    counts = Counts(description, {})
    shared = docs.sparkSession.sparkContext.broadcast((description, {w: counts[w] for w in words}))

    @F.arrow_udf("long")
    def count(column: pa.Array) -> pa.Array:
        key = hash(shared.value[0])
        if key not in _counts:
            _counts.clear()
            _counts[key] = Counts(*shared.value)
        return pa.array([_counts[key].of(x.as_py() or "") for x in column], pa.int64())

    return count(text_col)

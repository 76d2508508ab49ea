import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from rows import documents, texts
from tokenizers import Tokenizer

from pulsegrid.llm import bpe, token_counts

PATH = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
pytestmark = pytest.mark.skipif(not os.path.exists(PATH), reason="TOKENIZER_DIR has no vocabulary")
SPECIAL = ["a<|endoftext|>b <|endoftext|>", "it's 12,000 \n\n  x", "=" * 700, "ab" * 900]


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(PATH)


def test_automaton_finds_the_tokens_of_the_library(library):
    with open(PATH, encoding="utf-8") as f:
        codec = bpe.Codec(f.read())
    rng = random.Random(2)
    for _ in range(3000):
        letters = rng.choice(["ab", "aeh t", "thein", "01 ", "=-_ ", "abcdefghijklm nopqrstuvwxyz", " \n\t'sdlvm", "éüñßç中🙂  "])
        text = "".join(rng.choice(letters) for _ in range(rng.randint(0, 90)))
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == library.encode(text, add_special_tokens=False).ids
        assert codec.decode(ids).decode() == text


def test_columns_round_trip_and_count(spark, library):
    rows = [*texts(), *SPECIAL]
    docs = documents(spark, rows)
    ids = docs.select("doc_id", bpe.encoded(spark, PATH, F.col("text")).alias("ids"))
    back = ids.select("doc_id", "ids", bpe.decoded(spark, PATH, F.col("ids")).alias("text")).collect()
    expected = {k: library.encode(t or "", add_special_tokens=False).ids for k, t in enumerate(rows)}
    assert {r.doc_id: np.frombuffer(r.ids, "<u4").tolist() for r in back} == expected
    assert {r.doc_id: r.text for r in back} == {k: t or "" for k, t in enumerate(rows)}
    once = bpe.round_trip(docs, PATH)
    assert once.columns == [*docs.columns, "token_ids"]
    assert {(r.doc_id, r.token_ids, r.text) for r in once.collect()} == {tuple(r) for r in back}
    counted = docs.select("doc_id", token_counts.token_counts(docs, PATH).alias("n")).collect()
    assert {r.doc_id: r.n for r in counted} == {k: len(v) for k, v in expected.items()}


def test_counts_survive_a_full_cache(spark, library, monkeypatch):
    monkeypatch.setattr(token_counts, "WORKER_WORDS", 20)
    with open(PATH, encoding="utf-8") as f:
        counts = token_counts.Counts(f.read(), {" the": 1})
    for text in filter(None, texts()):
        assert counts.of(text) == len(library.encode(text, add_special_tokens=False).ids)


def test_empty_table(spark):
    docs = documents(spark, [])
    assert docs.select(token_counts.token_counts(docs, PATH)).count() == 0

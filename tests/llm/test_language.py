import random

from pyspark.sql import functions as F

from pulsegrid.llm import language

# Letter groups of two invented languages.
GROUPS = {"xa": ["th", "er", "on", "ing"], "xb": ["ció", "ña", "rr", "os"]}


def invented(rng, lang, n):
    return " ".join("".join(rng.choice(GROUPS[lang]) for _ in range(rng.randint(1, 4))) for _ in range(n))


def test_held_out_texts_are_recognised(spark):
    rng = random.Random(8)
    rows = [(k, invented(rng, lang, rng.randint(5, 120)), lang) for k in range(400) for lang in [rng.choice(list(GROUPS))]]
    rows += [(None, None, "xa"), (900, None, "xa"), (901, "", None), (902, "12 !? \n", "xb"), (903, invented(rng, "xb", 30_000), None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    network = language.learn(docs.where("doc_id % 3 != 1"))
    found = docs.select("doc_id", "lang", language.language(spark, network, F.col("text")).alias("f")).collect()
    tested = [r.f.lang == r.lang for r in found if r.doc_id is not None and r.doc_id % 3 == 1 and r.doc_id < 900]
    assert sum(tested) / len(tested) > 0.97
    assert all(0 <= r.f.score <= 1 for r in found)
    assert {r.doc_id: r.f.lang for r in found if r.doc_id is None or r.doc_id >= 900} == {None: "und", 900: "und", 901: "und", 902: "und", 903: "xb"}


def test_without_labels_all_is_undetermined(spark):
    docs = spark.createDataFrame([(1, "some text", None)], "doc_id long, text string, lang string")
    assert language.learn(docs) is None
    assert docs.select(language.language(spark, None, F.col("text")).alias("f")).first().f.lang == "und"

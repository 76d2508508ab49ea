"""From crawled documents to token ids, in five stages that each write their result.

Every stage is a function of (spark, docs, data folder). ``docs`` has the columns of the
documents table; all stages but the last return them again. An empty table passes through
all stages. Documents with a null or blank text go in the first stage. Rows that repeat an
id are judged together by the last three stages: they stay or go as one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import bpe, decontaminate, language, line_windows, queries
from pulsegrid.llm.near_duplicates import near_duplicates
from pulsegrid.sources.shared import new_folder

#: Documents whose language is less certain than this go.
LEAST_SCORE = 0.5


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents without letters or without a clear language.

    If no document has a language label, none can be learned, and all with letters stay.
    """
    network = language.learn(docs.where(~queries.held_out()))
    if network is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = language.language(spark, network, F.col("text"))
    return docs.where(found["score"] >= LEAST_SCORE)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take out passages that an earlier document has; documents left without text go."""
    left = line_windows.drop_repeated_windows(docs)
    return left.where(F.trim("text") != "").withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each class of near duplicates."""
    copies = near_duplicates(docs).where("not kept").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that share too many words with benchmark items."""
    found = decontaminate.contamination(docs, queries.table(spark, data_dir, "benchmark"))
    tainted = found.where(decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words"))).select("doc_id")
    return docs.join(tainted, "doc_id", "left_anti").select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of each document (32-bit, little-endian), and the text they decode to."""
    both = bpe.round_trip(docs.select("doc_id", "lang", "source", "text"), queries.vocabulary())
    return both.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))


STAGES = [
    ("language identification", identify_language),
    ("line dedup", drop_repeated_lines),
    ("near dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_copies),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each reading what the one before wrote."""
    docs = queries.table(spark, data_dir, "documents")
    folder = new_folder(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{k}")
        docs = spark.read.parquet(f"{folder}/{k}")
    return docs

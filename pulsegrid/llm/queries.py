"""The operators applied to whole tables, each a function of (spark, data folder).

Results carry ids, counts and digests, so that two runs can be compared without their
texts. Vocabulary files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pulsegrid.llm import bpe, decontaminate, language, line_windows, url_templates
from pulsegrid.llm.exact_duplicates import exact_duplicates
from pulsegrid.llm.line_frequency import judge_quality
from pulsegrid.llm.near_duplicates import near_duplicates
from pulsegrid.llm.repeated_bytes import drop_repeated_bytes
from pulsegrid.llm.resampling import resampled
from pulsegrid.llm.token_counts import token_counts
from pulsegrid.llm.vector_codes import compressed

BYTE_BPE = "byte_bpe_50k.json"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(name: str = BYTE_BPE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def held_out(id_col: str = "doc_id") -> Column:
    """A third of the documents by hashed id, which language training never sees."""
    return F.crc32(F.col(id_col).cast("string")) % 3 == 1


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its number of shingles and its class of near duplicates."""
    return near_duplicates(table(spark, data_dir, "documents"))


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's number of tokens, and digests of its ids and of their decoding."""
    both = bpe.round_trip(table(spark, data_dir, "documents").select("doc_id", "text"), vocabulary())
    return both.select("doc_id", (F.octet_length("token_ids") / 4).cast("long").alias("n_tokens"), F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("text", 256).alias("decoded_sha256"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's words, those shared with benchmark items, and whether that is too many."""
    found = decontaminate.contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontaminate.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def repeated_line_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's text without passages of three lines, or all of a shorter one, that came before."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text", F.size(F.split("text", "\n")).alias("n_lines"))
    left = F.when(F.col("text") == "", 0).otherwise(F.size(F.split("text", "\n")))
    return line_windows.drop_repeated_windows(docs).select("doc_id", "text", "n_lines", left.alias("n_lines_left"))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's language, predicted by a network that two thirds of them trained."""
    docs = table(spark, data_dir, "documents")
    network = language.learn(docs.where(~held_out()))
    found = docs.select("doc_id", held_out().alias("held_out"), language.language(spark, network, F.col("text")).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bytes and tokens, and whether it is over the usual context of 1,024."""
    docs = table(spark, data_dir, "documents")
    counted = docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), token_counts(docs, vocabulary()).alias("n_tokens"))
    return counted.select("*", (F.col("n_tokens") > 1024).alias("over_limit"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's quality measures, and whether it passes them and the line rule."""
    return judge_quality(table(spark, data_dir, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "n_removed"
    )


#: Hosts with path prefixes, and what holds for their pages whatever the labels say.
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page's host, path, fitting rule and verdict.

    The number in a page's path is the id of the document taken from it, whose label says
    whether the page is bad: toxic or of low quality.
    """
    pages = table(spark, data_dir, "pages").select("page_id", "url")
    bad = table(spark, data_dir, "labels").select("doc_id", ((F.col("toxic") == 1) | (F.col("quality") == 0)).alias("bad"))
    _, path = url_templates.host_and_path(F.col("url"))
    source = pages.select("page_id", F.regexp_extract(path, r"/(\d{1,18})(?!\d)", 1).try_cast("bigint").alias("doc_id"))
    return url_templates.judge_urls(pages, source.join(bad, "doc_id").select("page_id", "bad"), URL_RULES)


def repeated_byte_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's bytes, those removed as copies of earlier documents, and a digest of the rest."""
    cut = drop_repeated_bytes(table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, span: n + span["end"] - span["first"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of equal texts, of which the smallest id stays."""
    return exact_duplicates(table(spark, data_dir, "documents"))


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's weight by the words of the benchmark, and the rank of those drawn."""
    drawn = resampled(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each embedding's code and error, the error of all embeddings with its label, and a digest of the codebooks."""
    codes, codebooks = compressed(table(spark, data_dir, "embeddings"), carry=["label"])
    digest = hashlib.sha256(",".join(map(str, codebooks.reshape(-1).tolist())).encode()).hexdigest()
    of_label = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(of_label, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )

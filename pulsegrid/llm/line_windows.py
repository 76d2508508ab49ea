"""Removal of passages that repeat: windows of three consecutive lines, or of a whole shorter document, compared globally."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulsegrid.llm.storage import settled

WINDOW_LINES = 3


def covered_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per document with any, the runs of lines (from 0) that later copies of a window cover.

    Lines are split at ``\\n`` and compared without white space at their ends; blank lines
    don't count, but those inside a covered window go with it. The first occurrence of a
    window, by document id and then line number, stays; all later ones are covered, and
    overlapping ones merge. A document of only one or two lines that aren't blank has one
    window over them all, which equals only that of another such document. A row whose id is null is left alone; rows that share an id count as one
    document, so neither removes lines of the other.
    """
    line = F.transform(F.split(F.col(text_col), "\n"), lambda x, k: F.struct(k.alias("at"), F.regexp_replace(x, r"^\s+|\s+$", "").alias("line")))
    lines = (
        docs.where(F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("id"), F.filter(line, lambda x: x["line"] != "").alias("lines"))
        .select("id", F.transform("lines", lambda x: F.struct(x["at"].alias("at"), F.xxhash64(x["line"]).alias("hash"))).alias("lines"))
    )
    window = F.transform(
        F.sequence(F.lit(1), F.greatest(F.size("lines") - (WINDOW_LINES - 1), F.lit(1))),
        lambda k: F.struct(
            F.xxhash64(*[F.coalesce(F.try_element_at("lines", k + j)["hash"], F.lit(0).cast("long")) for j in range(WINDOW_LINES)]).alias("window"),
            F.element_at("lines", k)["at"].alias("first"),
            F.element_at("lines", F.least(k + (WINDOW_LINES - 1), F.size("lines")))["at"].alias("last"),
        ),
    )
    windows = settled(lines.where(F.size("lines") > 0).select("id", F.explode(window).alias("w")).select("id", "w.*"))
    kept = (
        windows.groupBy("window").agg(F.min(F.struct("id", "first")).alias("kept"), F.count("*").alias("copies"))
        .where("copies > 1").select("window", "kept")
    )
    later = windows.join(kept, "window").where(F.struct("id", "first") != F.col("kept"))
    def merge(runs, run):
        last = F.element_at(runs, -1)
        longer = F.struct(last["first"].alias("first"), F.greatest(last["last"], run["last"]).alias("last"))
        return F.when((F.size(runs) > 0) & (F.try_element_at(runs, F.lit(-1))["last"] + 1 >= run["first"]), F.concat(F.slice(runs, 1, F.size(runs) - 1), F.array(longer))).otherwise(F.concat(runs, F.array(run)))

    runs = F.array_sort(F.collect_list(F.struct("first", "last")))
    return later.groupBy("id").agg(runs.alias("runs")).select("id", F.aggregate("runs", F.expr("cast(array() as array<struct<first: int, last: int>>)"), merge).alias("covered"))


def drop_repeated_windows(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the covered lines taken out of the text, all columns and rows kept.

    A null text stays null; a text of which every line is covered becomes empty.
    """
    covered = covered_lines(docs, id_col, text_col).select(F.col("id").alias("__id"), F.col("covered").alias("__covered"))
    left = F.array_join(F.filter(F.split(F.col(text_col), "\n"), lambda x, k: ~F.exists("__covered", lambda run: k.between(run["first"], run["last"]))), "\n")
    return docs.join(covered, docs[id_col] == covered["__id"], "left").select(
        *[(F.when(F.col("__covered").isNull(), F.col(text_col)).otherwise(left)).alias(c) if c == text_col else docs[c] for c in docs.columns]
    )

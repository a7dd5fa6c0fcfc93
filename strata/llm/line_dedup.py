"""Remove runs of lines that an earlier place in the corpus already holds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import input_table
from .words import left_join_by_id, lines_of, row_id

WINDOW_LINES = 3


def repeated_lines(documents: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """Line numbers (from 0) that later copies of a window cover, by :func:`row_id`.

    A window is ``window`` consecutive lines that hold a word; blank lines
    between them belong to it.  Windows are equal when their lines are, blank
    lines aside.  The first of equal windows, by doc_id and line, stays.
    Every removed line has an equal line earlier on, so no line is lost.
    """
    lines = lines_of(F.col("text"))
    filled = F.filter(F.transform(lines, lambda line, i: F.struct(i.alias("at"), line.alias("line"))), lambda x: x["line"].rlike(r"[^\x20\x09-\x0D]"))
    found = (
        documents.select(row_id().alias("row_id"), filled.alias("filled"))
        .where(F.size("filled") >= window)
        .select("row_id", F.explode(F.transform(
            F.sequence(F.lit(1), F.size("filled") - (window - 1)),
            lambda i: F.struct(
                F.element_at("filled", i)["at"].alias("start"),
                F.element_at("filled", i + (window - 1))["at"].alias("end"),
                F.unhex(F.md5(F.array_join(F.slice("filled", i, window)["line"], "\n").cast("binary"))).alias("key"),
            ))).alias("w"))
        .select("row_id", "w.*")
    )
    first = found.groupBy("key").agg(F.min(F.struct("row_id", "start")).alias("first"), F.count(F.lit(1)).alias("copies")).where("copies > 1").drop("copies")
    return (
        found.join(first, "key")
        .where(~F.struct("row_id", "start").eqNullSafe(F.col("first")))
        .groupBy("row_id")
        .agg(F.array_distinct(F.flatten(F.collect_set(F.sequence("start", "end")))).alias("_covered"))
    )


def dedupe_lines(documents: DataFrame, window: int = WINDOW_LINES) -> DataFrame:
    """``documents`` with the lines of :func:`repeated_lines` taken out of
    ``text``; two new last columns, ``n_lines`` and ``n_removed_lines``.

    Other columns are left alone (one named like a new column gives way).  A
    NULL or unchanged text stays as it is; a document with fewer filled lines
    than ``window`` is never changed.  Rows of equal doc_id and text count as one
    document; other rows that share a doc_id, or have none, each stand alone.
    """
    every = F.size(lines_of(F.col("text")))
    rest = F.array_except(F.sequence(F.lit(0), every - 1), F.col("_covered"))
    # The lines are the one element of an array, so that a text is split once and not for each line.
    kept = F.transform(F.array(lines_of(F.col("text"))), lambda lines: F.transform(rest, lambda i: F.get(lines, i)))[0]
    changed = F.col("_covered").isNotNull() & F.col("text").isNotNull()
    old = [c for c in documents.columns if c not in ("n_lines", "n_removed_lines")]
    out = left_join_by_id(documents.select(*old, row_id().alias("_row_id")), repeated_lines(documents, window).withColumnRenamed("row_id", "_row_id"), "_row_id")
    return (
        out.withColumn("n_lines", every)
        .withColumn("n_removed_lines", F.when(changed, every - F.size(rest)).otherwise(0))
        .withColumn("text", F.when(changed, F.array_join(kept, "\n")).otherwise(F.col("text")))
        .drop("_covered", "_row_id")
    )


def deduped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its text after line dedup."""
    return dedupe_lines(input_table(spark, data_dir, "documents").select("doc_id", "text"))

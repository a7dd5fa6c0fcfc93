"""Prepare a table of documents for training, stage by stage.

Each stage reads what the one before it wrote.  All but the last return the
columns of the documents; the last returns the packed pieces.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.line_dedup import dedupe_lines
from strata.llm.packing import pack_documents
from strata.llm.quality import keep_good
from strata.llm.similar_documents import keep_one_of_similar
from strata.llm.substring_dedup import remove_repeats
from strata.sources.tables import input_table, work_dir


def measured(new: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs``, with n_chars to match the new texts where it is one."""
    return (new.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else new).select(docs.columns)


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return keep_good(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that repeat an earlier run of three."""
    return measured(dedupe_lines(docs), docs)


def similar_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return keep_one_of_similar(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out passages that occur again anywhere."""
    return measured(remove_repeats(docs), docs)


def packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack what is left into sequences of 2048 tokens."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("similar_documents", similar_documents),
    ("repeated_passages", repeated_passages),
    ("packing", packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages, one after another, over the documents of ``sf_dir``."""
    folder, docs = work_dir(spark, "corpus"), input_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs

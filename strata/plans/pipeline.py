"""The daily run: initial load if needed, incremental merge, Silver
rebuild, history update and star schema, in one Spark session, stopping at
the first failure."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables
from . import bronze, gold, history, silver


def run_daily(
    spark: SparkSession,
    feed: DataFrame,
    files: DataFrame,
    root: str,
    as_of: dt.date = silver.RUN_DATE,
    load_at: dt.datetime = bronze.MERGE_AT,
    initial_at: dt.datetime = bronze.INITIAL_LOAD_AT,
) -> dict[str, DataFrame]:
    """Run every stage against the tables under ``root`` and return them.

    Bronze is created from the initial files when absent; the incremental
    files are then upserted; Silver is rebuilt; the history is created or
    updated; the star schema is rebuilt.  The clock is fixed once for the
    run (``as_of``, ``load_at``).  Any stage's error stops the run, leaving
    every table written so far complete and readable.
    """
    paths = {
        "bronze": f"{root}/bronze",
        "silver": f"{root}/silver",
        "history": f"{root}/history",
        "gold": f"{root}/gold",
    }
    out = {}
    bronze.initial_load(spark, feed, files, paths["bronze"], initial_at)
    out["bronze"] = bronze.incremental_merge(spark, feed, files, paths["bronze"], at=load_at)
    out["silver"] = silver.build_silver(spark, paths["bronze"], paths["silver"], as_of)
    if tables.table_exists(spark, paths["history"]):
        out["history"] = history.update_history(spark, paths["history"], out["silver"], paths["history"], as_of)
    else:
        out["history"] = history.initial_history(spark, out["silver"], paths["history"], as_of)
    out.update(gold.build_star(spark, out["silver"], paths["gold"]))
    return out


def run_summary(result: dict[str, DataFrame]) -> DataFrame:
    """One row per table of a run: its name and row count."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in result.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def daily_end_to_end_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily run over a new folder that starts from the stored Bronze
    and history tables; returns the row count of every table it wrote."""
    root = tables.work_dir(spark, "daily_end_to_end_run")
    tables.replace_table(tables.input_table(spark, data_dir, "bronze_txn"), f"{root}/bronze")
    tables.replace_table(tables.input_table(spark, data_dir, "txn_history"), f"{root}/history")
    result = run_daily(
        spark, bronze.feed_lines(spark, data_dir), tables.input_table(spark, data_dir, "feed_files"), root
    )
    return run_summary(result)

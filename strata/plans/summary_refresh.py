"""Keep a stored daily sales summary up to date from the sales that a merge changes.

Each changed sale takes its old figures off its old day and adds its new ones
to its new day.  The rest of Bronze is read once, to find the old rows, and never
summed again.  The summary is stored by month; months whose figures stay are not written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..operators.joins import checked_broadcast
from ..sources import tables
from ..sources.parts import read_parts, write_parts
from . import bronze, sales_reports, silver

FIGURES = ("transactions", "units", "revenue", "bulk_transactions")


def summary(bronze_rows: DataFrame) -> DataFrame:
    """Figures for each sale date of what Silver keeps of some Bronze rows."""
    return sales_reports.daily_sales(silver.clean_bronze(bronze_rows)).select("date", *FIGURES)


def figure_changes(stored_bronze: DataFrame, batch: DataFrame) -> DataFrame:
    """By how much upserting ``batch`` changes the figures of each day; days without a change are left out."""
    keys = batch.where(F.col(retail.KEY).isNotNull()).select(retail.KEY)
    old = summary(stored_bronze.join(checked_broadcast(keys, bronze.BROADCAST_KEYS_MAX_ROWS), retail.KEY, "left_semi"))
    signed = summary(batch).unionByName(old.select("date", *((-F.col(x)).alias(x) for x in FIGURES)))
    changes = signed.groupBy("date").agg(*(F.sum(x).alias(x) for x in FIGURES))
    return changes.where(" or ".join(f"{x} != 0" for x in FIGURES))


def month() -> Column:
    return F.date_format("date", "yyyy-MM")


def refresh_summary(changes: DataFrame, path: str) -> list[str]:
    """Add changes to the summary at ``path``; returns the months that were rewritten."""
    changes = tables.stored(changes, "summary-changes")
    months = sorted(r[0] for r in changes.select(month()).distinct().collect())
    if months:
        old = read_parts(changes.sparkSession, path, months)
        write_parts(old.unionByName(changes).groupBy("date").agg(*(F.sum(x).alias(x) for x in FIGURES)), path, month())
    return months


def daily_summary_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary after new files were merged, beside the figures from before."""
    root = tables.work_dir(spark, "daily_summary_refresh")
    stored, path = f"{data_dir.rstrip('/')}/bronze_txn.parquet", f"{root}/summary"
    feed, files = bronze.feed_lines(spark, data_dir), tables.input_table(spark, data_dir, "feed_files")
    write_parts(summary(tables.read_table(spark, stored)), path, month())
    before = read_parts(spark, path)
    batch = tables.stored(bronze.incremental_batch(feed, files), "merge-batch")
    changes = figure_changes(tables.read_table(spark, stored), batch)
    bronze.merge_batch(spark, batch, stored, f"{root}/bronze")
    refresh_summary(changes, path)
    old = before.select("date", F.col("transactions").alias("old_transactions"), F.col("revenue").alias("old_revenue"))
    return read_parts(spark, path).join(old, "date", "left").fillna(0, ["old_transactions", "old_revenue"])


DAILY_SUMMARY_REFRESH_SQL = f"""
WITH merged AS ({bronze.BRONZE_INCREMENTAL_MERGE_SQL}),
was AS ({silver.SILVER_CLEAN_SQL}),
now AS (WITH bronze_txn AS (SELECT * FROM merged) {silver.SILVER_CLEAN_SQL.replace("WITH typed AS", ", typed AS", 1)}),
rows AS (SELECT *, 0 AS old FROM now UNION ALL SELECT *, 1 AS old FROM was)
SELECT date, count(*) FILTER (old = 0) AS transactions, CAST(coalesce(sum(quantity) FILTER (old = 0), 0) AS BIGINT) AS units,
       CAST(coalesce(sum(total_amount) FILTER (old = 0), 0) AS BIGINT) AS revenue,
       count(*) FILTER (old = 0 AND purchase_type = 'BULK_PURCHASE') AS bulk_transactions,
       count(*) FILTER (old = 1) AS old_transactions, CAST(coalesce(sum(total_amount) FILTER (old = 1), 0) AS BIGINT) AS old_revenue
FROM rows WHERE date IS NOT NULL GROUP BY date
"""

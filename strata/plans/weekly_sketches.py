"""Small weekly summaries that tell how many different sales arrived in any span of weeks.

Sales are sent again in later weeks, so weekly counts don't add up.  Each week's
ids go into a sketch of a few kilobytes; sketches of several weeks merge into one
that counts an id once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..operators.joins import checked_broadcast
from ..sources import tables

#: Sketch size as a power of two.  The standard error is 0.8 %.
SKETCH_POWER = 14


def week_summaries(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Per week of delivery (its Monday): lines, and a sketch of the ids on them."""
    weeks = files.select("file_id", F.to_date(F.date_trunc("week", "delivered_at")).alias("week"))
    return feed.select("file_id", "transaction_id").join(checked_broadcast(weeks), "file_id").groupBy("week").agg(
        F.count(F.lit(1)).alias("lines"), F.hll_sketch_agg("transaction_id", F.lit(SKETCH_POWER)).alias("ids"))


def sales_by_span(summaries: DataFrame) -> DataFrame:
    """Lines and about how many different sales for every pair of weeks.

    From each first week on, sketches are merged week by week."""
    weeks = F.lit([r[0] for r in summaries.select("week").orderBy("week").collect()]).cast("array<date>")
    spans = summaries.select(F.explode(F.filter(weeks, lambda x: x <= F.col("week"))).alias("from_week"), F.col("week").alias("to_week"), "lines", "ids")
    so_far = Window.partitionBy("from_week").orderBy("to_week").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return spans.select(
        "from_week", "to_week", F.sum("lines").over(so_far).alias("lines"),
        F.hll_sketch_estimate(F.hll_union_agg("ids").over(so_far)).alias("approx_sales"))


def approx_sales_any_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a summary for each week and answer every span of weeks from them."""
    feed, files = (tables.input_table(spark, data_dir, x) for x in ("txn_feed", "feed_files"))
    return sales_by_span(tables.stored(week_summaries(feed, files), "week-summaries"))


#: The exact number of different sales, which approx_sales comes near.
SALES_ANY_WEEKS_SQL = """
WITH l AS (SELECT CAST(date_trunc('week', timezone('UTC', delivered_at)) AS DATE) AS week, transaction_id FROM txn_feed JOIN feed_files USING (file_id)),
w AS (SELECT DISTINCT week FROM l)
SELECT a.week AS from_week, b.week AS to_week, count(*) AS lines, count(DISTINCT transaction_id) AS sales
FROM w a JOIN w b ON a.week <= b.week JOIN l ON l.week BETWEEN a.week AND b.week GROUP BY ALL
"""

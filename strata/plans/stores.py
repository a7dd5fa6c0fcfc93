"""Sales per store.  Bronze and Silver drop the store code, so it comes from
the delivered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.ingest import filter_valid
from ..sources import tables
from . import bronze, silver


def monthly_store_sales(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Transactions, units and revenue per store and sale month.

    Each id counts once, with the line it ends with after all accepted files.
    Many files have no store column, so the store is the one named by the last
    file that names any (of several in that file, the greatest).  Both steps
    group by id, so the join between them needs no further shuffle.
    """
    lines = bronze.batch_lines(feed, files)
    sales = filter_valid(silver.typed_bronze(bronze.stamp(bronze.last_lines(lines)))).where(F.col("date").isNotNull())
    stores = (
        lines.where(F.col("transaction_id").isNotNull() & F.col("store_code").isNotNull())
        .groupBy("transaction_id")
        .agg(F.max(F.struct("delivered_at", "file_id", "store_code"))["store_code"].alias("store_code"))
    )
    return (
        sales.join(stores, "transaction_id", "left")
        .groupBy("store_code", F.year("date").alias("year"), F.month("date").alias("month"))
        .agg(F.count(F.lit(1)).alias("transactions"), F.sum("quantity").cast("long").alias("units"), F.sum("total_amount").cast("long").alias("revenue"))
    )


def store_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly sales of each store over all delivered files."""
    return monthly_store_sales(tables.input_table(spark, data_dir, "txn_feed"), tables.input_table(spark, data_dir, "feed_files"))


#: Cleaned as Silver is, over the Bronze table that a full replay leaves.
STORE_MONTHLY_SALES_SQL = f"""
WITH bronze_txn AS ({bronze.BRONZE_FULL_REPLAY_SQL}),
s AS ({silver.SILVER_CLEAN_SQL}),
{bronze._ACCEPTED},
c AS (SELECT transaction_id, arg_max(store_code, row(delivered_at, file_id, store_code)) AS store_code
      FROM txn_feed JOIN accepted USING (file_id) WHERE transaction_id IS NOT NULL AND store_code IS NOT NULL GROUP BY transaction_id)
SELECT store_code, CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_amount) AS BIGINT) AS revenue
FROM s LEFT JOIN c USING (transaction_id) WHERE transaction_id IS NOT NULL AND date IS NOT NULL GROUP BY ALL
"""

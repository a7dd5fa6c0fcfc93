"""Find when a store's share of monthly revenue moved to a new level."""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..sources import tables
from .stores import monthly_store_sales

FIRST_MONTH, MONTHS, SHORTEST = dt.date(2022, 1, 1), 30, 3


def monthly_shares(sales: DataFrame, first: dt.date = FIRST_MONTH, months: int = MONTHS) -> DataFrame:
    """Per store its share of all stores' revenue in each month, as an array.

    0 for a month without sales of the store, or in which all stores' revenue isn't positive."""
    at = (F.col("year") - first.year) * 12 + F.col("month") - first.month
    own = sales.withColumn("at", at).where(F.col("store_code").isNotNull() & F.col("at").between(0, months - 1))
    totals = own.groupBy("at").agg(F.sum("revenue").alias("total"))
    share = F.when(F.col("total") > 0, F.col("revenue") / F.col("total")).otherwise(0.0)
    shares = own.join(F.broadcast(totals), "at").groupBy("store_code").agg(F.map_from_entries(F.collect_list(F.struct("at", share))).alias("shares"))
    return shares.select("store_code", F.transform(F.sequence(F.lit(0), F.lit(months - 1)), lambda i: F.coalesce(F.element_at("shares", i), F.lit(0.0))).alias("shares"))


def levels(series: list[float], shortest: int = SHORTEST) -> list[int]:
    """Where runs of about one level start, at the least cost.

    A run costs the squared differences from its mean and a penalty that follows
    from how much neighbouring values differ.  Costs equal to nine digits are
    ties; fewest runs, then earliest starts, win.
    """
    n, mean = len(series), math.fsum(series) / len(series)
    series = [x - mean for x in series]
    sums, squares = [0.0], [0.0]
    for x in series:
        sums.append(sums[-1] + x)
        squares.append(squares[-1] + x * x)
    penalty = 2 * math.log(n) * sum((b - a) ** 2 for a, b in zip(series, series[1:])) / (n - 1) / 2
    best: list[tuple[float, list[int]] | None] = [(0.0, [])] + [None] * n
    for end in range(shortest, n + 1):
        for start in range(end - shortest + 1):
            if best[start]:
                spread = max(0.0, squares[end] - squares[start] - (sums[end] - sums[start]) ** 2 / (end - start))
                cost, starts = best[start][0] + spread + penalty, [*best[start][1], start]
                old = best[end]
                tied = old and math.isclose(cost, old[0], rel_tol=1e-9, abs_tol=1e-18)
                if not old or ((len(starts), starts) < (len(old[1]), old[1]) if tied else cost < old[0]):
                    best[end] = (cost, starts)
    return best[n][1]


def revenue_shifts(shares: DataFrame, first: dt.date = FIRST_MONTH) -> DataFrame:
    """One row per store and run of months at one level, with the change from the run before."""

    def split(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for store, series in zip(batch["store_code"], batch["shares"], strict=True):
                series = [float(x) for x in series]
                starts = levels(series)
                for start, end in zip(starts, [*starts[1:], len(series)], strict=True):
                    rows.append((store, start, end - 1, math.fsum(series[start:end]) / (end - start)))
            yield pd.DataFrame(rows, columns=["store_code", "start", "end", "mean_share"])

    runs = shares.mapInPandas(split, "store_code string, start int, end int, mean_share double")
    month = lambda x: F.add_months(F.lit(first), F.col(x))
    before = F.lag("mean_share").over(Window.partitionBy("store_code").orderBy("start"))
    return runs.select("store_code", month("start").alias("first_month"), month("end").alias("last_month"), "mean_share", (F.col("mean_share") - before).alias("change"))


def store_revenue_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Levels of every store's share of revenue over 30 months."""
    sales = monthly_store_sales(tables.input_table(spark, data_dir, "txn_feed"), tables.input_table(spark, data_dir, "feed_files"))
    return revenue_shifts(monthly_shares(tables.stored(sales, "store-months")))

"""Repair misspelt and foreign product categories in Silver."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tables

#: Share of all rows from which on a category is a standard one, so there are 200 at most.
STANDARD_SHARE = 0.005
#: A repair may change one character in so many.
CHARACTERS_PER_CHANGE = 3


def standard_categories(silver: DataFrame, share: float = STANDARD_SHARE) -> list[str]:
    """The non-empty categories that ``share`` of all rows hold."""
    counts = silver.groupBy("product_category").agg(F.count(F.lit(1)).alias("rows"))
    total = counts.select(F.sum("rows")).scalar()
    return [r[0] for r in counts.where((F.col("rows") >= share * total) & (F.col("product_category") != "")).select("product_category").collect()]


def with_repairs(silver: DataFrame, standards: list[str]) -> DataFrame:
    """``silver`` with ``distance`` and ``repaired_category``.

    ``distance`` is the least number of characters to insert, delete or replace
    that leads to a standard category, and NULL for NULL and standard ones.  The
    repair is the only standard category at that distance, if it changes a third
    of the characters at most; else NULL.
    """
    name = F.col("product_category")
    near = F.array(*(F.struct(F.levenshtein(name, F.lit(x)).alias("distance"), F.lit(x).alias("to")) for x in sorted(standards)))
    odd = name.isNotNull() & ~name.isin(standards) if standards else F.lit(False)
    marked = silver.withColumn("_near", F.when(odd, near))
    least = F.array_min("_near")["distance"]
    closest = F.filter("_near", lambda x: x["distance"] == F.col("distance"))
    fits = (F.size(closest) == 1) & (CHARACTERS_PER_CHANGE * F.col("distance") <= F.length(name))
    return marked.withColumn("distance", least if standards else F.lit(None).cast("int")).withColumn(
        "repaired_category", F.when(fits, F.element_at(closest, 1)["to"]) if standards else F.lit(None).cast("string")).drop("_near")


def silver_category_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store Silver with repaired categories; returns the rows whose category isn't a standard one."""
    silver = tables.input_table(spark, data_dir, "silver_txn")
    standards = standard_categories(silver)
    marked = with_repairs(silver, standards)
    repaired = marked.withColumn("product_category", F.coalesce("repaired_category", "product_category"))
    tables.replace_table(repaired.select(silver.columns), f"{tables.work_dir(spark, 'silver_category_repair')}/silver")
    name = F.col("product_category")
    return marked.where(name.isNotNull() & ~name.isin(standards)).select("transaction_id", "product_category", "distance", "repaired_category")

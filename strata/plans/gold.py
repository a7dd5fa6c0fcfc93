"""Gold star schema: three dimensions with dense surrogate keys and a sales
fact at transaction grain, all built from Silver."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators.joins import lookup_key
from ..operators.keys import distinct_members, surrogate_key
from ..sources import tables

CUSTOMER_ATTRS = ("gender", "age", "age_group")
CUSTOMER_ORDER = ("gender", "age_group", "age")
PRODUCT_ATTRS = ("product_category", "price_category")

#: Units and revenue by quarter, age group and price band.  The fact is summed
#: by its keys first, so rows without a key meet the dimensions as one row.
QUARTER_REPORT = """
WITH sales AS (
  SELECT customer_key, product_key, date_key, count(*) AS transactions, sum(quantity) AS units, sum(total_amount) AS revenue
  FROM fact_sales GROUP BY customer_key, product_key, date_key
)
SELECT d.year, d.quarter, c.age_group, p.price_category,
       sum(s.transactions) AS transactions, sum(s.units) AS units, sum(s.revenue) AS revenue
FROM sales s
LEFT JOIN dim_customer c ON s.customer_key = c.customer_key
LEFT JOIN dim_product p ON s.product_key = p.product_key
LEFT JOIN dim_date d ON s.date_key = d.date_key
GROUP BY d.year, d.quarter, c.age_group, p.price_category
"""


def _asc_nulls_first(cols):
    return [F.col(c).asc_nulls_first() for c in cols]


def dim_customer(silver: DataFrame) -> DataFrame:
    """Distinct (gender, age, age_group), keyed by gender, age group, age."""
    members = distinct_members(silver, CUSTOMER_ATTRS)
    keyed = surrogate_key(members, _asc_nulls_first(CUSTOMER_ORDER), "customer_key")
    return keyed.select("customer_key", *CUSTOMER_ATTRS)


def dim_product(silver: DataFrame) -> DataFrame:
    """Distinct (product_category, price_category), keyed in that order."""
    members = distinct_members(silver, PRODUCT_ATTRS)
    keyed = surrogate_key(members, _asc_nulls_first(PRODUCT_ATTRS), "product_key")
    return keyed.select("product_key", *PRODUCT_ATTRS)


def dim_date(silver: DataFrame) -> DataFrame:
    """Observed sale dates, keyed chronologically, with calendar parts."""
    members = distinct_members(silver, ["date"])
    keyed = surrogate_key(members, _asc_nulls_first(["date"]), "date_key")
    return keyed.withColumns(C.calendar_parts("date")).select("date_key", "date", "year", "month", "day", "quarter")


def fact_sales(silver: DataFrame, customers: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """Each Silver row with its three keys and its measures."""
    fact = silver.select("transaction_id", *CUSTOMER_ATTRS, *PRODUCT_ATTRS, "date", "quantity", "price_per_unit", "total_amount")
    fact = lookup_key(fact, customers, CUSTOMER_ATTRS, "customer_key")
    fact = lookup_key(fact, products, PRODUCT_ATTRS, "product_key")
    fact = lookup_key(fact, dates, ["date"], "date_key")
    return fact.select("transaction_id", "customer_key", "product_key", "date_key", "quantity", "price_per_unit", "total_amount")


def build_star(spark: SparkSession, silver: DataFrame, gold_root: str) -> dict[str, DataFrame]:
    """Build and store the three dimensions, then the fact from the stored
    dimensions, so the fact's keys are the stored ones.  Each write keeps
    the stored schema of its table and rejects extra or mistyped columns."""
    out = {}
    for name, build in (("dim_customer", dim_customer), ("dim_product", dim_product), ("dim_date", dim_date)):
        path = f"{gold_root}/{name}"
        tables.overwrite_table(build(silver), path)
        out[name] = tables.read_table(spark, path)
    fact = fact_sales(silver, out["dim_customer"], out["dim_product"], out["dim_date"])
    tables.overwrite_table(fact, f"{gold_root}/fact_sales")
    out["fact_sales"] = tables.read_table(spark, f"{gold_root}/fact_sales")
    return out


def extended(stored: DataFrame, silver: DataFrame, attrs: Sequence[str], order: Sequence[str], key: str) -> DataFrame:
    """Keys and attributes of a stored dimension with the new members of
    ``silver``, whose keys follow the greatest stored one in the order ``order``."""
    new = silver.select(*attrs).subtract(stored.select(*attrs))
    last = stored.agg(F.coalesce(F.max(key), F.lit(0))).first()[0]
    added = surrogate_key(new, _asc_nulls_first(order), key).withColumn(key, F.col(key) + last)
    return stored.select(key, *attrs).unionByName(added)


def refresh_star(spark: SparkSession, silver: DataFrame, gold_root: str) -> dict[str, DataFrame]:
    """Add the new members of Silver to the stored dimensions and rebuild the
    fact.  Stored members stay and keep their keys, so saved reports stay valid."""
    out = {}
    for name, attrs, order, key in (
        ("dim_customer", CUSTOMER_ATTRS, CUSTOMER_ORDER, "customer_key"),
        ("dim_product", PRODUCT_ATTRS, PRODUCT_ATTRS, "product_key"),
        ("dim_date", ("date",), ("date",), "date_key"),
    ):
        path = f"{gold_root}/{name}"
        stored = tables.read_table(spark, path)
        rows = extended(stored, silver, attrs, order, key)
        if name == "dim_date":
            rows = rows.withColumns(C.calendar_parts("date"))
        tables.overwrite_table(rows.select(stored.columns), path)
        out[name] = tables.read_table(spark, path)
    tables.overwrite_table(fact_sales(silver, out["dim_customer"], out["dim_product"], out["dim_date"]), f"{gold_root}/fact_sales")
    out["fact_sales"] = tables.read_table(spark, f"{gold_root}/fact_sales")
    return out


def reconcile(silver: DataFrame, fact: DataFrame) -> DataFrame:
    """One row comparing the fact with Silver: counts, revenue, NULL keys."""
    s = silver.agg(F.count(F.lit(1)).alias("silver_rows"), F.sum("total_amount").cast("long").alias("silver_revenue"))
    f = fact.agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("total_amount").cast("long").alias("fact_revenue"),
        F.count_if(F.col("customer_key").isNull()).alias("null_customer_keys"),
        F.count_if(F.col("product_key").isNull()).alias("null_product_keys"),
        F.count_if(F.col("date_key").isNull()).alias("null_date_keys"),
    )
    # Two one-row aggregates side by side: union them and take each column's
    # only non-NULL value, which needs no join.
    both = s.unionByName(f, allowMissingColumns=True)
    return both.agg(
        *[F.max(c).alias(c) for c in (
            "silver_rows", "fact_rows", "silver_revenue", "fact_revenue",
            "null_customer_keys", "null_product_keys", "null_date_keys",
        )]
    )


# --- jobs over the stored tables -------------------------------------------


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.input_table(spark, data_dir, "silver_txn")


def _dimension_job(spark: SparkSession, data_dir: str, name: str, build) -> DataFrame:
    path = f"{tables.work_dir(spark, name)}/{name}"
    tables.overwrite_table(build(_silver(spark, data_dir)), path)
    return tables.read_table(spark, path)


def dim_customer_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension of the stored Silver snapshot."""
    return _dimension_job(spark, data_dir, "dim_customer", dim_customer)


def dim_product_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product dimension of the stored Silver snapshot."""
    return _dimension_job(spark, data_dir, "dim_product", dim_product)


def dim_date_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date dimension of the stored Silver snapshot."""
    return _dimension_job(spark, data_dir, "dim_date", dim_date)


def fact_sales_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """All four Gold tables from the stored Silver snapshot; returns the fact."""
    star = build_star(spark, _silver(spark, data_dir), f"{tables.work_dir(spark, 'gold')}")
    return star["fact_sales"]


def star_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile a freshly built star schema with Silver."""
    silver = _silver(spark, data_dir)
    star = build_star(spark, silver, tables.work_dir(spark, "gold"))
    return reconcile(silver, star["fact_sales"])


def star_quarter_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly report asked in SQL of a freshly stored star schema."""
    star = build_star(spark, _silver(spark, data_dir), tables.work_dir(spark, "gold"))
    return tables.sql_over_tables(spark, star, QUARTER_REPORT)


DIM_CUSTOMER_BUILD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY gender ASC NULLS FIRST, age_group ASC NULLS FIRST, age ASC NULLS FIRST) AS BIGINT) AS customer_key,
       gender, age, age_group
FROM (SELECT DISTINCT gender, age, age_group FROM silver_txn)
"""

DIM_PRODUCT_BUILD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY product_category ASC NULLS FIRST, price_category ASC NULLS FIRST) AS BIGINT) AS product_key,
       product_category, price_category
FROM (SELECT DISTINCT product_category, price_category FROM silver_txn)
"""

DIM_DATE_BUILD_SQL = """
SELECT CAST(row_number() OVER (ORDER BY date ASC NULLS FIRST) AS BIGINT) AS date_key, date,
       CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month,
       CAST(day(date) AS INTEGER) AS day, CAST(quarter(date) AS INTEGER) AS quarter
FROM (SELECT DISTINCT date FROM silver_txn)
"""

FACT_SALES_BUILD_SQL = f"""
WITH c AS ({DIM_CUSTOMER_BUILD_SQL}), p AS ({DIM_PRODUCT_BUILD_SQL}), d AS ({DIM_DATE_BUILD_SQL})
SELECT s.transaction_id, c.customer_key, p.product_key, d.date_key, s.quantity, s.price_per_unit, s.total_amount
FROM silver_txn s
LEFT JOIN c ON s.gender = c.gender AND s.age = c.age AND s.age_group = c.age_group
LEFT JOIN p ON s.product_category = p.product_category AND s.price_category = p.price_category
LEFT JOIN d ON s.date = d.date
"""

STAR_RECONCILIATION_SQL = """
SELECT CAST(count(*) AS BIGINT) AS silver_rows, CAST(count(*) AS BIGINT) AS fact_rows,
       CAST(sum(total_amount) AS BIGINT) AS silver_revenue, CAST(sum(total_amount) AS BIGINT) AS fact_revenue,
       CAST(count(*) FILTER (WHERE gender IS NULL OR age IS NULL OR age_group IS NULL) AS BIGINT) AS null_customer_keys,
       CAST(count(*) FILTER (WHERE product_category IS NULL OR price_category IS NULL) AS BIGINT) AS null_product_keys,
       CAST(count(*) FILTER (WHERE date IS NULL) AS BIGINT) AS null_date_keys
FROM silver_txn
"""

STAR_QUARTER_REPORT_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter,
       CASE WHEN gender IS NOT NULL AND age IS NOT NULL THEN age_group END AS age_group,
       CASE WHEN product_category IS NOT NULL THEN price_category END AS price_category,
       count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_amount) AS BIGINT) AS revenue
FROM silver_txn GROUP BY ALL
"""

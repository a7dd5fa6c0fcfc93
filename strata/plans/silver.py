"""Silver: the cleaned, typed snapshot of Bronze, rebuilt in full on every run."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..functions import cleaning as C
from ..operators.dedupe import dedupe_rows
from ..operators.ingest import cast_integers, days_since, fill_nulls, filter_valid, parse_dates, positive, standardize_columns
from ..sources import tables

RUN_DATE = dt.date(2024, 7, 1)
#: Rows that a task should type, about; typing a row takes far longer than reading it.
TYPED_ROWS = 100_000


def typed_columns(df: DataFrame) -> dict:
    """Typing of the raw business fields: the date parsed, numbers cast,
    text standardised."""
    out = {"date": C.parse_sale_date("date")}
    for c in retail.INT_COLUMNS:
        out[c] = C.parse_int(c)
    for c in retail.TEXT_COLUMNS:
        out[c] = C.standardize_text(c)
    return out


def type_feed(feed: DataFrame) -> DataFrame:
    """Every raw feed line typed, dropping nothing."""
    return feed.withColumns(typed_columns(feed)).select(
        "transaction_id",
        "file_id",
        "date",
        "gender",
        "age",
        "age_group",
        "product_category",
        "quantity",
        "price_per_unit",
        "total_amount",
    )


def typed_bronze(bronze: DataFrame) -> DataFrame:
    """Bronze rows typed and filled, before deduplication and filtering."""
    typed = standardize_columns(cast_integers(parse_dates(bronze)))
    typed = typed.withColumn("transaction_id", F.col("transaction_id").cast("long"))
    typed = fill_nulls(typed, {c: 0 for c in retail.FILL_ZERO_COLUMNS})
    return typed.select(*retail.BRONZE_COLUMNS)


def passes_filters() -> F.Column:
    """Age, quantity and unit price all above zero; NULL fails."""
    return positive(retail.POSITIVE_COLUMNS)


def clean_bronze(bronze: DataFrame, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Silver rows from Bronze rows.

    Types and standardises, fills missing quantity, price and total with 0,
    keeps rows equal in every column once, keeps rows with age, quantity and
    price above zero, then adds price band, purchase type, processing date
    and days since the sale.  The filter is row-wise, so it runs before the
    distinct and shrinks what the distinct shuffles.
    """
    typed = dedupe_rows(filter_valid(typed_bronze(bronze)))
    return typed.withColumns(
        {
            "price_category": C.price_category("price_per_unit"),
            "purchase_type": C.purchase_type("total_amount"),
            "processing_date": C.run_date(as_of),
            "days_since_purchase": days_since("date", as_of),
        }
    ).select(*retail.SILVER_COLUMNS)


def rejected_rows(bronze: DataFrame) -> DataFrame:
    """Bronze rows that cleaning drops, with the failed checks in order."""
    typed = bronze.withColumns(
        {
            "_age": C.parse_int("age"),
            "_quantity": F.coalesce(C.parse_int("quantity"), F.lit(0)),
            "_price": F.coalesce(C.parse_int("price_per_unit"), F.lit(0)),
        }
    )
    checks = [
        (F.coalesce(F.col("_age") > 0, F.lit(False)), "age"),
        (F.col("_quantity") > 0, "quantity"),
        (F.col("_price") > 0, "price_per_unit"),
    ]
    reasons = F.filter(
        F.array(*[F.when(~ok, F.lit(name)) for ok, name in checks]), lambda x: x.isNotNull()
    )
    return (
        typed.withColumn("reasons", reasons)
        .where(F.size("reasons") > 0)
        .select(
            F.col("transaction_id").cast("long").alias("transaction_id"),
            F.col("age").alias("raw_age"),
            F.col("quantity").alias("raw_quantity"),
            F.col("price_per_unit").alias("raw_price_per_unit"),
            "ingestion_timestamp",
            "source_file",
            "reasons",
        )
    )


def build_silver(spark: SparkSession, bronze_path: str, silver_path: str, as_of: dt.date = RUN_DATE) -> DataFrame:
    """Read Bronze, rebuild Silver and replace the stored table, rows and schema.

    Next to many small files, Spark reads several large ones in one task, so the
    rows are dealt out evenly before they are typed."""
    bronze = tables.spread(tables.read_table(spark, bronze_path), retail.BRONZE_COLUMNS, TYPED_ROWS)
    silver = clean_bronze(bronze, as_of)
    tables.replace_table(silver, silver_path)
    return tables.read_table(spark, silver_path)


# --- jobs over the stored tables -------------------------------------------


def typed_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every txn_feed line with its date parsed, numbers cast and text standardised."""
    return type_feed(tables.input_table(spark, data_dir, "txn_feed"))


def silver_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild Silver from the stored Bronze table and store it."""
    root = tables.work_dir(spark, "silver_clean")
    return build_silver(spark, f"{data_dir.rstrip('/')}/bronze_txn.parquet", f"{root}/silver", RUN_DATE)


def silver_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows that Silver cleaning drops, stored as a quarantine table."""
    root = tables.work_dir(spark, "silver_rejects")
    rejects = rejected_rows(tables.input_table(spark, data_dir, "bronze_txn"))
    tables.replace_table(rejects, f"{root}/silver_rejects")
    return tables.read_table(spark, f"{root}/silver_rejects")


TYPED_FEED_SQL = r"""
SELECT transaction_id, file_id,
  CASE WHEN regexp_matches(date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN try_strptime(date, '%d-%m-%Y')::DATE
       WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS date,
  upper(trim(gender, ' ')) AS gender,
  TRY_CAST(regexp_extract(age, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS age,
  upper(trim(age_group, ' ')) AS age_group,
  upper(trim(product_category, ' ')) AS product_category,
  TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS quantity,
  TRY_CAST(regexp_extract(price_per_unit, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS price_per_unit,
  TRY_CAST(regexp_extract(total_amount, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS total_amount
FROM txn_feed
"""

SILVER_CLEAN_SQL = r"""
WITH typed AS (
  SELECT DISTINCT transaction_id,
    CASE WHEN regexp_matches(date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN try_strptime(date, '%d-%m-%Y')::DATE
         WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS date,
    upper(trim(gender, ' ')) AS gender,
    TRY_CAST(regexp_extract(age, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS age,
    upper(trim(age_group, ' ')) AS age_group,
    upper(trim(product_category, ' ')) AS product_category,
    coalesce(TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER), 0) AS quantity,
    coalesce(TRY_CAST(regexp_extract(price_per_unit, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER), 0) AS price_per_unit,
    coalesce(TRY_CAST(regexp_extract(total_amount, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER), 0) AS total_amount,
    ingestion_timestamp, source_file
  FROM bronze_txn
)
SELECT *,
  CASE WHEN price_per_unit >= 500 THEN 'HIGH' WHEN price_per_unit >= 100 THEN 'MEDIUM' ELSE 'LOW' END AS price_category,
  CASE WHEN total_amount >= 1000 THEN 'BULK_PURCHASE' ELSE 'REGULAR_PURCHASE' END AS purchase_type,
  DATE '2024-07-01' AS processing_date,
  CAST(DATE '2024-07-01' - date AS INTEGER) AS days_since_purchase
FROM typed
WHERE age > 0 AND quantity > 0 AND price_per_unit > 0
"""

SILVER_REJECTS_SQL = r"""
WITH t AS (
  SELECT transaction_id, age AS raw_age, quantity AS raw_quantity, price_per_unit AS raw_price_per_unit,
    ingestion_timestamp, source_file,
    TRY_CAST(regexp_extract(age, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS a,
    coalesce(TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER), 0) AS q,
    coalesce(TRY_CAST(regexp_extract(price_per_unit, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER), 0) AS p
  FROM bronze_txn
), r AS (
  SELECT *, list_filter([CASE WHEN coalesce(a > 0, false) THEN NULL ELSE 'age' END,
                         CASE WHEN q > 0 THEN NULL ELSE 'quantity' END,
                         CASE WHEN p > 0 THEN NULL ELSE 'price_per_unit' END], lambda x: x IS NOT NULL) AS reasons
  FROM t
)
SELECT transaction_id, raw_age, raw_quantity, raw_price_per_unit, ingestion_timestamp, source_file, reasons
FROM r WHERE len(reasons) > 0
"""

"""Sales reports over the Silver snapshot.

Every report is one DataFrame plan: a partial (map-side) aggregate, one
shuffle on the grouping keys, then, where a report needs it, a window over
the already aggregated rows, which are few (dates, months, segments).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..sources import tables


def _rows() -> Column:
    return F.count(F.lit(1))


def _revenue(c: str = "total_amount") -> Column:
    return F.sum(c).cast("long")


def _dated(silver: DataFrame) -> DataFrame:
    return silver.where(F.col("date").isNotNull())


def _safe_ratio(num: Column, den: Column) -> Column:
    return F.when(den != 0, num / den)


def daily_sales(silver: DataFrame) -> DataFrame:
    """Per sale date: transactions, units, revenue, bulk purchases, average ticket."""
    return (
        _dated(silver)
        .groupBy("date")
        .agg(
            _rows().alias("transactions"),
            F.sum("quantity").cast("long").alias("units"),
            _revenue().alias("revenue"),
            F.count_if(F.col("purchase_type") == "BULK_PURCHASE").alias("bulk_transactions"),
        )
        .withColumn("avg_ticket", F.col("revenue") / F.col("transactions"))
    )


def monthly_category(silver: DataFrame) -> DataFrame:
    """Per (year, month, product_category): transactions, units, revenue."""
    return (
        _dated(silver)
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "product_category")
        .agg(_rows().alias("transactions"), F.sum("quantity").cast("long").alias("units"), _revenue().alias("revenue"))
    )


def segments(silver: DataFrame) -> DataFrame:
    """Per (gender, age_group): transactions, revenue, mean quantity, revenue share."""
    g = silver.groupBy("gender", "age_group").agg(
        _rows().alias("transactions"), _revenue().alias("revenue"), F.avg("quantity").alias("avg_quantity")
    )
    total = F.sum("revenue").over(Window.partitionBy())
    return g.withColumn("revenue_share", _safe_ratio(F.col("revenue"), total))


def price_bands(silver: DataFrame) -> DataFrame:
    """Per (product_category, price_category): transactions, revenue, share of the category."""
    g = silver.groupBy("product_category", "price_category").agg(_rows().alias("transactions"), _revenue().alias("revenue"))
    cat_total = F.sum("revenue").over(Window.partitionBy("product_category"))
    return g.withColumn("share_of_category", _safe_ratio(F.col("revenue"), cat_total))


_ROLLUP_LEVEL = {0: "month", 1: "quarter", 3: "year", 7: "total"}


def calendar_rollup(silver: DataFrame) -> DataFrame:
    """Revenue per month, quarter, year and in total (a ROLLUP)."""
    g = (
        _dated(silver)
        .rollup(F.year("date").alias("year"), F.quarter("date").alias("quarter"), F.month("date").alias("month"))
        .agg(_rows().alias("transactions"), _revenue().alias("revenue"), F.grouping_id().alias("_gid"))
    )
    level = None
    for gid, name in _ROLLUP_LEVEL.items():
        level = F.when(F.col("_gid") == gid, name) if level is None else level.when(F.col("_gid") == gid, name)
    return g.select(level.alias("level"), "year", "quarter", "month", "transactions", "revenue")


def gender_category_cube(silver: DataFrame) -> DataFrame:
    """Every combination of gender and category plus margins and the grand total."""
    return silver.cube("gender", "product_category").agg(
        (F.grouping("gender") == 1).alias("gender_all"),
        (F.grouping("product_category") == 1).alias("category_all"),
        _rows().alias("transactions"),
        _revenue().alias("revenue"),
    ).select("gender", "product_category", "gender_all", "category_all", "transactions", "revenue")


def weekdays(silver: DataFrame) -> DataFrame:
    """Per day of week (1 Monday .. 7 Sunday): transactions, revenue, trading
    days and revenue per trading day.  Aggregates per date first, so the
    distinct day count needs no second distinct pass."""
    per_day = _dated(silver).groupBy("date").agg(_rows().alias("n"), _revenue().alias("r"))
    return (
        per_day.groupBy((F.weekday("date") + 1).alias("day_of_week"))
        .agg(F.sum("n").cast("long").alias("transactions"), F.sum("r").cast("long").alias("revenue"), F.count(F.lit(1)).alias("days"))
        .withColumn("avg_revenue_per_day", F.col("revenue") / F.col("days"))
    )


def recency(silver: DataFrame) -> DataFrame:
    """Transactions and revenue per recency bucket of days_since_purchase."""
    d = F.col("days_since_purchase")
    bucket = (
        F.when(d.isNull(), "unknown")
        .when(d < 0, "future")
        .when(d <= 30, "0-30")
        .when(d <= 90, "31-90")
        .when(d <= 365, "91-365")
        .otherwise("366+")
    )
    return silver.groupBy(bucket.alias("bucket")).agg(_rows().alias("transactions"), _revenue().alias("revenue"))


def quantities(silver: DataFrame) -> DataFrame:
    """Transactions per basket quantity and their share of all rows."""
    g = silver.groupBy("quantity").agg(_rows().alias("transactions"))
    return g.withColumn("share", F.col("transactions") / F.sum("transactions").over(Window.partitionBy()))


def top_days(silver: DataFrame, k: int = 10) -> DataFrame:
    """The k dates with the highest revenue, ties at the cut kept."""
    per_day = _dated(silver).groupBy("date").agg(_rows().alias("transactions"), _revenue().alias("revenue"))
    ranked = per_day.withColumn("rank", F.rank().over(Window.orderBy(F.col("revenue").desc())))
    return ranked.where(F.col("rank") <= k).select("rank", "date", "revenue", "transactions")


def top_categories(silver: DataFrame, k: int = 3) -> DataFrame:
    """The k best-selling categories of each month by revenue, ties kept."""
    g = (
        silver.where(F.col("date").isNotNull() & F.col("product_category").isNotNull())
        .groupBy(F.year("date").alias("year"), F.month("date").alias("month"), "product_category")
        .agg(_revenue().alias("revenue"))
    )
    w = Window.partitionBy("year", "month").orderBy(F.col("revenue").desc())
    return g.withColumn("rank", F.rank().over(w)).where(F.col("rank") <= k)


def running(silver: DataFrame) -> DataFrame:
    """Per date revenue with cumulative revenue and transactions."""
    per_day = _dated(silver).groupBy("date").agg(_rows().alias("n"), _revenue().alias("revenue"))
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "date",
        "revenue",
        F.sum("revenue").over(w).cast("long").alias("cumulative_revenue"),
        F.sum("n").over(w).cast("long").alias("cumulative_transactions"),
    )


def trailing_week(silver: DataFrame) -> DataFrame:
    """Per date revenue with the trailing seven calendar days' revenue."""
    per_day = _dated(silver).groupBy("date").agg(_revenue().alias("revenue"))
    w = Window.orderBy(F.unix_date("date")).rangeBetween(-6, 0)
    return per_day.withColumn("revenue_7d", F.sum("revenue").over(w).cast("long")).withColumn(
        "avg_daily_7d", F.col("revenue_7d") / 7
    )


def month_growth(silver: DataFrame) -> DataFrame:
    """Monthly revenue, the previous calendar month's and the growth rate."""
    g = _dated(silver).groupBy(F.year("date").alias("year"), F.month("date").alias("month")).agg(_revenue().alias("revenue"))
    idx = F.col("year") * 12 + F.col("month")
    w = Window.orderBy(idx)
    prev = F.when(F.lag(idx).over(w) == idx - 1, F.lag("revenue").over(w))
    return g.withColumn("prev_revenue", prev).withColumn(
        "growth", _safe_ratio(F.col("revenue") - F.col("prev_revenue"), F.col("prev_revenue"))
    )


def year_over_year(silver: DataFrame) -> DataFrame:
    """Yearly revenue per category against the previous year's."""
    g = (
        silver.where(F.col("date").isNotNull() & F.col("product_category").isNotNull())
        .groupBy("product_category", F.year("date").alias("year"))
        .agg(_revenue().alias("revenue"))
    )
    w = Window.partitionBy("product_category").orderBy("year")
    prior = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("revenue").over(w))
    return g.withColumn("prior_year_revenue", prior).withColumn(
        "growth", _safe_ratio(F.col("revenue") - F.col("prior_year_revenue"), F.col("prior_year_revenue"))
    )


def exact_quantiles(silver: DataFrame) -> DataFrame:
    """Per category: n, nearest-rank median and 90th percentile, min and max.

    ``percentile_disc`` returns the smallest value whose cumulative share
    reaches q, i.e. the ceil(q*n)-th smallest; its buffer is a value->count
    map, merged map-side, so it is exact without sorting the group.
    """
    return (
        silver.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(
            _rows().alias("n"),
            F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY total_amount)").cast("int").alias("p50"),
            F.expr("percentile_disc(0.9) WITHIN GROUP (ORDER BY total_amount)").cast("int").alias("p90"),
            F.min("total_amount").alias("min_total"),
            F.max("total_amount").alias("max_total"),
        )
    )


def approx_quantiles(silver: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per category: n and approximate median and 90th percentile
    (rank error at most n / accuracy)."""
    q = F.percentile_approx("total_amount", [0.5, 0.9], accuracy)
    return (
        silver.where(F.col("product_category").isNotNull())
        .groupBy("product_category")
        .agg(_rows().alias("n"), q.alias("_q"))
        .select(
            "product_category",
            "n",
            F.col("_q")[0].cast("int").alias("approx_p50"),
            F.col("_q")[1].cast("int").alias("approx_p90"),
        )
    )


def total_mismatches(silver: DataFrame) -> DataFrame:
    """Rows whose total differs from quantity x unit price."""
    expected = F.col("quantity").cast("long") * F.col("price_per_unit").cast("long")
    t = F.col("total_amount")
    return (
        silver.withColumn("expected", expected)
        .where(t.cast("long") != F.col("expected"))
        .withColumn("difference", t.cast("long") - F.col("expected"))
        .withColumn("kind", F.when(t == 0, "zero").when(t < 0, "negative").otherwise("other"))
        .select("transaction_id", "quantity", "price_per_unit", "total_amount", "expected", "difference", "kind")
    )


def age_conflicts(silver: DataFrame) -> DataFrame:
    """Rows whose stated age group differs from the source's age bands."""
    return (
        silver.where(F.col("age_group").isNotNull())
        .withColumn("expected_group", C.expected_age_group("age"))
        .where(F.col("age_group") != F.col("expected_group"))
        .select("transaction_id", "age", "age_group", "expected_group")
    )


def approx_segments_per_day(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per date: exact rows and an HLL++ estimate of distinct customer segments.

    A segment is the struct (gender, age, age_group), so a NULL field is
    still a counted value."""
    seg = F.struct("gender", "age", "age_group")
    return _dated(silver).groupBy("date").agg(
        _rows().alias("transactions"), F.approx_count_distinct(seg, rsd).alias("approx_segments")
    )


PROFILED_COLUMNS = (
    "transaction_id", "date", "gender", "age", "age_group", "product_category", "quantity",
    "price_per_unit", "total_amount", "source_file", "price_category", "purchase_type",
    "processing_date", "days_since_purchase",
)


def profile(silver: DataFrame, columns=PROFILED_COLUMNS) -> DataFrame:
    """Per column: NULL count, distinct non-NULL count, least and greatest value.

    Least and greatest are taken in the column's own type in one pass and
    then written as text.  Distinct counts come from (column, value) pairs
    deduplicated by one partial + final aggregate, instead of one distinct
    aggregate per column.
    """
    stats = silver.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"n_{i}") for i, c in enumerate(columns)],
        *[F.min(c).cast("string").alias(f"lo_{i}") for i, c in enumerate(columns)],
        *[F.max(c).cast("string").alias(f"hi_{i}") for i, c in enumerate(columns)],
    )
    stats = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.col(f"n_{i}").alias("null_count"),
                        F.col(f"lo_{i}").alias("min_value"),
                        F.col(f"hi_{i}").alias("max_value"),
                    )
                    for i, c in enumerate(columns)
                ]
            )
        ).alias("s")
    ).select("s.*")
    pairs = silver.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns])
        ).alias("p")
    ).select("p.*").where(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(F.count(F.lit(1)).alias("distinct_count"))
    return (
        stats.join(F.broadcast(distinct), "column_name", "left")
        .select(
            "column_name",
            "null_count",
            F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long").alias("distinct_count"),
            "min_value",
            "max_value",
        )
    )


# --- jobs over the stored Silver snapshot -----------------------------------


def _silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.input_table(spark, data_dir, "silver_txn")


def daily_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_sales(_silver(spark, data_dir))


def monthly_category_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_category(_silver(spark, data_dir))


def segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return segments(_silver(spark, data_dir))


def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return price_bands(_silver(spark, data_dir))


def revenue_rollup_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    return calendar_rollup(_silver(spark, data_dir))


def sales_cube_gender_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return gender_category_cube(_silver(spark, data_dir))


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekdays(_silver(spark, data_dir))


def recency_buckets(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency(_silver(spark, data_dir))


def quantity_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantities(_silver(spark, data_dir))


def top_revenue_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_days(_silver(spark, data_dir))


def top_categories_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_categories(_silver(spark, data_dir))


def running_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return running(_silver(spark, data_dir))


def trailing_7day_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return trailing_week(_silver(spark, data_dir))


def month_over_month_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    return month_growth(_silver(spark, data_dir))


def yoy_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_over_year(_silver(spark, data_dir))


def revenue_quantiles_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_quantiles(_silver(spark, data_dir))


def approx_revenue_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_quantiles(_silver(spark, data_dir))


def total_mismatch_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return total_mismatches(_silver(spark, data_dir))


def age_group_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_conflicts(_silver(spark, data_dir))


def approx_distinct_segments_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_segments_per_day(_silver(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile(_silver(spark, data_dir))


# --- the same reports in SQL, for checking ----------------------------------

DAILY_SALES_SUMMARY_SQL = """
SELECT date, count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units,
       CAST(sum(total_amount) AS BIGINT) AS revenue,
       count(*) FILTER (WHERE purchase_type = 'BULK_PURCHASE') AS bulk_transactions,
       sum(total_amount) / count(*) AS avg_ticket
FROM silver_txn WHERE date IS NOT NULL GROUP BY date
"""

MONTHLY_CATEGORY_SALES_SQL = """
SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, product_category,
       count(*) AS transactions, CAST(sum(quantity) AS BIGINT) AS units, CAST(sum(total_amount) AS BIGINT) AS revenue
FROM silver_txn WHERE date IS NOT NULL GROUP BY ALL
"""

SEGMENT_SALES_SQL = """
SELECT gender, age_group, count(*) AS transactions, CAST(sum(total_amount) AS BIGINT) AS revenue,
       avg(quantity) AS avg_quantity,
       CASE WHEN sum(sum(total_amount)) OVER () <> 0 THEN sum(total_amount) / sum(sum(total_amount)) OVER () END AS revenue_share
FROM silver_txn GROUP BY gender, age_group
"""

PRICE_BAND_MIX_SQL = """
SELECT product_category, price_category, count(*) AS transactions, CAST(sum(total_amount) AS BIGINT) AS revenue,
       CASE WHEN sum(sum(total_amount)) OVER (PARTITION BY product_category) <> 0
            THEN sum(total_amount) / sum(sum(total_amount)) OVER (PARTITION BY product_category) END AS share_of_category
FROM silver_txn GROUP BY product_category, price_category
"""

REVENUE_ROLLUP_CALENDAR_SQL = """
SELECT CASE grouping(year(date), quarter(date), month(date)) WHEN 0 THEN 'month' WHEN 1 THEN 'quarter'
            WHEN 3 THEN 'year' ELSE 'total' END AS level,
       CAST(year(date) AS INTEGER) AS year, CAST(quarter(date) AS INTEGER) AS quarter, CAST(month(date) AS INTEGER) AS month,
       count(*) AS transactions, CAST(sum(total_amount) AS BIGINT) AS revenue
FROM silver_txn WHERE date IS NOT NULL
GROUP BY ROLLUP (year(date), quarter(date), month(date))
"""

SALES_CUBE_GENDER_CATEGORY_SQL = """
SELECT gender, product_category, grouping(gender) = 1 AS gender_all, grouping(product_category) = 1 AS category_all,
       count(*) AS transactions, CAST(sum(total_amount) AS BIGINT) AS revenue
FROM silver_txn GROUP BY CUBE (gender, product_category)
"""

WEEKDAY_PROFILE_SQL = """
SELECT CAST(isodow(date) AS INTEGER) AS day_of_week, count(*) AS transactions, CAST(sum(total_amount) AS BIGINT) AS revenue,
       count(DISTINCT date) AS days, sum(total_amount) / count(DISTINCT date) AS avg_revenue_per_day
FROM silver_txn WHERE date IS NOT NULL GROUP BY 1
"""

RECENCY_BUCKETS_SQL = """
SELECT CASE WHEN days_since_purchase IS NULL THEN 'unknown' WHEN days_since_purchase < 0 THEN 'future'
            WHEN days_since_purchase <= 30 THEN '0-30' WHEN days_since_purchase <= 90 THEN '31-90'
            WHEN days_since_purchase <= 365 THEN '91-365' ELSE '366+' END AS bucket,
       count(*) AS transactions, CAST(sum(total_amount) AS BIGINT) AS revenue
FROM silver_txn GROUP BY 1
"""

QUANTITY_DISTRIBUTION_SQL = """
SELECT quantity, count(*) AS transactions, count(*) / sum(count(*)) OVER () AS share
FROM silver_txn GROUP BY quantity
"""

TOP_REVENUE_DAYS_SQL = """
SELECT * FROM (
  SELECT CAST(rank() OVER (ORDER BY sum(total_amount) DESC) AS INTEGER) AS rank, date,
         CAST(sum(total_amount) AS BIGINT) AS revenue, count(*) AS transactions
  FROM silver_txn WHERE date IS NOT NULL GROUP BY date
) WHERE rank <= 10
"""

TOP_CATEGORIES_PER_MONTH_SQL = """
SELECT * FROM (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, product_category,
         CAST(sum(total_amount) AS BIGINT) AS revenue,
         CAST(rank() OVER (PARTITION BY year(date), month(date) ORDER BY sum(total_amount) DESC) AS INTEGER) AS rank
  FROM silver_txn WHERE date IS NOT NULL AND product_category IS NOT NULL GROUP BY year(date), month(date), product_category
) WHERE rank <= 3
"""

RUNNING_REVENUE_SQL = """
SELECT date, CAST(sum(total_amount) AS BIGINT) AS revenue,
       CAST(sum(sum(total_amount)) OVER (ORDER BY date) AS BIGINT) AS cumulative_revenue,
       CAST(sum(count(*)) OVER (ORDER BY date) AS BIGINT) AS cumulative_transactions
FROM silver_txn WHERE date IS NOT NULL GROUP BY date
"""

TRAILING_7DAY_REVENUE_SQL = """
WITH d AS (SELECT date, sum(total_amount) AS revenue FROM silver_txn WHERE date IS NOT NULL GROUP BY date)
SELECT a.date, CAST(a.revenue AS BIGINT) AS revenue, CAST(sum(b.revenue) AS BIGINT) AS revenue_7d,
       sum(b.revenue) / 7 AS avg_daily_7d
FROM d a JOIN d b ON b.date BETWEEN a.date - INTERVAL 6 DAY AND a.date
GROUP BY a.date, a.revenue
"""

MONTH_OVER_MONTH_GROWTH_SQL = """
WITH m AS (
  SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, CAST(sum(total_amount) AS BIGINT) AS revenue
  FROM silver_txn WHERE date IS NOT NULL GROUP BY 1, 2
)
SELECT a.year, a.month, a.revenue, b.revenue AS prev_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM m a LEFT JOIN m b ON b.year * 12 + b.month = a.year * 12 + a.month - 1
"""

YOY_CATEGORY_REVENUE_SQL = """
WITH y AS (
  SELECT product_category, CAST(year(date) AS INTEGER) AS year, CAST(sum(total_amount) AS BIGINT) AS revenue
  FROM silver_txn WHERE date IS NOT NULL AND product_category IS NOT NULL GROUP BY 1, 2
)
SELECT a.product_category, a.year, a.revenue, b.revenue AS prior_year_revenue,
       CASE WHEN b.revenue <> 0 THEN (a.revenue - b.revenue) / b.revenue END AS growth
FROM y a LEFT JOIN y b ON b.product_category = a.product_category AND b.year = a.year - 1
"""

REVENUE_QUANTILES_EXACT_SQL = """
WITH r AS (
  SELECT product_category, total_amount,
         row_number() OVER (PARTITION BY product_category ORDER BY total_amount) AS k,
         count(*) OVER (PARTITION BY product_category) AS n
  FROM silver_txn WHERE product_category IS NOT NULL
)
SELECT product_category, max(n) AS n,
       max(total_amount) FILTER (WHERE k = ceil(0.5 * n)) AS p50,
       max(total_amount) FILTER (WHERE k = ceil(0.9 * n)) AS p90,
       min(total_amount) AS min_total, max(total_amount) AS max_total
FROM r GROUP BY product_category
"""

TOTAL_MISMATCH_REPORT_SQL = """
SELECT transaction_id, quantity, price_per_unit, total_amount,
       CAST(quantity AS BIGINT) * price_per_unit AS expected,
       total_amount - CAST(quantity AS BIGINT) * price_per_unit AS difference,
       CASE WHEN total_amount = 0 THEN 'zero' WHEN total_amount < 0 THEN 'negative' ELSE 'other' END AS kind
FROM silver_txn WHERE total_amount <> CAST(quantity AS BIGINT) * price_per_unit
"""

AGE_GROUP_CONFLICTS_SQL = """
SELECT transaction_id, age, age_group, expected_group FROM (
  SELECT *, CASE WHEN age < 30 THEN 'ADOLESCENT' WHEN age < 50 THEN 'ADULT' ELSE 'SENIOR' END AS expected_group
  FROM silver_txn WHERE age_group IS NOT NULL
) WHERE age_group <> expected_group
"""

COLUMN_PROFILE_SQL = """
SELECT column_name, count(*) FILTER (WHERE v IS NULL) AS null_count, count(DISTINCT v) AS distinct_count,
       min_value, max_value
FROM (
  SELECT 'transaction_id' AS column_name, CAST(transaction_id AS VARCHAR) AS v FROM silver_txn
  UNION ALL SELECT 'date', CAST(date AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'gender', gender FROM silver_txn
  UNION ALL SELECT 'age', CAST(age AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'age_group', age_group FROM silver_txn
  UNION ALL SELECT 'product_category', product_category FROM silver_txn
  UNION ALL SELECT 'quantity', CAST(quantity AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'price_per_unit', CAST(price_per_unit AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'total_amount', CAST(total_amount AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'source_file', source_file FROM silver_txn
  UNION ALL SELECT 'price_category', price_category FROM silver_txn
  UNION ALL SELECT 'purchase_type', purchase_type FROM silver_txn
  UNION ALL SELECT 'processing_date', CAST(processing_date AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'days_since_purchase', CAST(days_since_purchase AS VARCHAR) FROM silver_txn
) u
JOIN (
  SELECT 'transaction_id' AS name, CAST(min(transaction_id) AS VARCHAR) AS min_value, CAST(max(transaction_id) AS VARCHAR) AS max_value FROM silver_txn
  UNION ALL SELECT 'date', CAST(min(date) AS VARCHAR), CAST(max(date) AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'gender', min(gender), max(gender) FROM silver_txn
  UNION ALL SELECT 'age', CAST(min(age) AS VARCHAR), CAST(max(age) AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'age_group', min(age_group), max(age_group) FROM silver_txn
  UNION ALL SELECT 'product_category', min(product_category), max(product_category) FROM silver_txn
  UNION ALL SELECT 'quantity', CAST(min(quantity) AS VARCHAR), CAST(max(quantity) AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'price_per_unit', CAST(min(price_per_unit) AS VARCHAR), CAST(max(price_per_unit) AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'total_amount', CAST(min(total_amount) AS VARCHAR), CAST(max(total_amount) AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'source_file', min(source_file), max(source_file) FROM silver_txn
  UNION ALL SELECT 'price_category', min(price_category), max(price_category) FROM silver_txn
  UNION ALL SELECT 'purchase_type', min(purchase_type), max(purchase_type) FROM silver_txn
  UNION ALL SELECT 'processing_date', CAST(min(processing_date) AS VARCHAR), CAST(max(processing_date) AS VARCHAR) FROM silver_txn
  UNION ALL SELECT 'days_since_purchase', CAST(min(days_since_purchase) AS VARCHAR), CAST(max(days_since_purchase) AS VARCHAR) FROM silver_txn
) m ON m.name = u.column_name
GROUP BY column_name, min_value, max_value
"""

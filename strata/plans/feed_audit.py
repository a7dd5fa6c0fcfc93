"""Audits of the delivered feed: headers, control totals, repeats, dates,
spellings, re-deliveries and the loader's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..functions import cleaning as C
from ..operators.dedupe import ascending_nulls_last, count_copies, keep_first
from ..operators.headers import header_checks
from ..operators.joins import checked_broadcast
from ..sources import tables
from .bronze import feed_lines

# Fields that tell two lines of one id apart: the business fields and store_code.
LINE_FIELDS = retail.BUSINESS_FIELDS + ("store_code",)


def _rows():
    return F.count(F.lit(1))


def header_report(files: DataFrame) -> DataFrame:
    """Per delivered file: normalised names, missing, repeated and extra
    names, and the accept or reject verdict."""
    return header_checks(files).select(
        "file_id", "normalized_columns", "missing_columns", "duplicate_columns", "extra_columns", "status"
    )


def control_totals(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Declared against delivered line counts per file.  Lines are counted
    per file first, so the join sees one row per file on each side."""
    counts = feed.groupBy("file_id").agg(_rows().alias("delivered_rows"))
    j = files.join(counts, "file_id", "left").withColumn("delivered_rows", F.coalesce("delivered_rows", F.lit(0)).cast("long"))
    diff = F.col("delivered_rows") - F.col("declared_rows").cast("long")
    return j.select(
        "file_id",
        "file_name",
        "declared_rows",
        "delivered_rows",
        diff.alias("difference"),
        F.when(F.col("declared_rows").isNull(), "unknown").when(diff == 0, "match").otherwise("mismatch").alias("status"),
    )


def duplicate_ids(feed: DataFrame) -> DataFrame:
    """(file, id) pairs sent more than once, exact repeats told apart from
    conflicting versions."""
    return (
        feed.where(F.col("transaction_id").isNotNull())
        .groupBy("file_id", "transaction_id")
        .agg(_rows().alias("line_count"), F.count_distinct(F.struct(*LINE_FIELDS)).alias("distinct_versions"))
        .where(F.col("line_count") >= 2)
        .withColumn("conflicting", F.col("distinct_versions") > 1)
    )


def dedupe_per_file(feed: DataFrame) -> DataFrame:
    """One line per (file, id), NULL id as one id per file; the survivor's
    fields sort first, by code point with NULL last."""
    return keep_first(feed, ["file_id", "transaction_id"], ascending_nulls_last(LINE_FIELDS)).select(*retail.FEED_COLUMNS)


def exact_row_dedupe(feed: DataFrame) -> DataFrame:
    """Distinct feed rows with their number of copies."""
    return count_copies(feed.select(*retail.FEED_COLUMNS))


def quarantine(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Feed lines with every reason they cannot load cleanly, in order;
    clean lines get an empty list."""
    status = checked_broadcast(header_checks(files).select("file_id", "status"))
    lines = feed.join(status, "file_id", "left")
    typed = {
        "_date": C.parse_sale_date("date"),
        "_age": C.parse_int("age"),
        "_quantity": C.parse_int("quantity"),
        "_price": C.parse_int("price_per_unit"),
        "_total": C.parse_int("total_amount"),
    }
    lines = lines.withColumns(typed)

    def bad(c):
        return F.coalesce(F.col(c) <= 0, F.lit(True))

    checks = [
        (F.coalesce(F.col("status") == "rejected", F.lit(False)), "file_rejected"),
        (F.col("transaction_id").isNull(), "null_id"),
        (F.col("_date").isNull(), "bad_date"),
        (bad("_age"), "bad_age"),
        (bad("_quantity"), "bad_quantity"),
        (bad("_price"), "bad_price"),
        (F.col("total_amount").isNotNull() & F.col("_total").isNull(), "bad_total"),
    ]
    reasons = F.filter(F.array(*[F.when(cond, F.lit(name)) for cond, name in checks]), lambda x: x.isNotNull())
    return lines.withColumn("reasons", reasons).select(*retail.FEED_COLUMNS, "reasons")


def late_lines(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of incremental files dated before their file's business date."""
    inc = checked_broadcast(files.where(F.col("batch_kind") == "incremental").select("file_id", "business_date"))
    j = feed.join(inc, "file_id").withColumn("sale_date", C.parse_sale_date("date"))
    return j.where(F.col("sale_date") < F.col("business_date")).select(
        "file_id", "transaction_id", "sale_date", "business_date",
        F.datediff("business_date", "sale_date").alias("days_late"),
    )


def future_lines(feed: DataFrame, files: DataFrame) -> DataFrame:
    """Lines dated after the UTC day their file was delivered."""
    f = checked_broadcast(files.select("file_id", C.utc_date("delivered_at").alias("delivered_date")))
    j = feed.join(f, "file_id").withColumn("sale_date", C.parse_sale_date("date"))
    return j.where(F.col("sale_date") > F.col("delivered_date")).select(
        "file_id", "transaction_id", "sale_date", "delivered_date",
        F.datediff("sale_date", "delivered_date").alias("days_ahead"),
    )


def redeliveries(files: DataFrame, feed: DataFrame) -> DataFrame:
    """Names delivered more than once, and whether all copies hold the same
    multiset of lines.

    Exact, without comparing copies pairwise: lines are counted per (name,
    content, delivery); the copies agree when every content occurs in every
    delivery of its name with one and the same count.
    """
    w_first = F.struct(F.col("delivered_at"), F.col("file_id"))
    w_last = F.struct(F.col("delivered_at"), F.col("file_id"))
    names = (
        files.groupBy("file_name")
        .agg(
            _rows().alias("deliveries"),
            F.min(w_first).getField("file_id").alias("first_file_id"),
            F.max(w_last).getField("file_id").alias("last_file_id"),
        )
        .where(F.col("deliveries") >= 2)
    )
    repeated = files.select("file_id", "file_name").join(names.select("file_name"), "file_name", "left_semi")
    content = ["transaction_id"] + list(LINE_FIELDS)
    per_delivery = (
        feed.join(checked_broadcast(repeated), "file_id")
        .groupBy("file_name", "file_id", *content)
        .agg(_rows().alias("n"))
    )
    per_content = per_delivery.groupBy("file_name", *content).agg(
        F.count(F.lit(1)).alias("copies_with"), F.min("n").alias("lo"), F.max("n").alias("hi")
    )
    j = per_content.join(names.select("file_name", "deliveries"), "file_name")
    agree = j.groupBy("file_name").agg(
        F.bool_and((F.col("copies_with") == F.col("deliveries")) & (F.col("lo") == F.col("hi"))).alias("same")
    )
    return names.join(agree, "file_name", "left").select(
        "file_name", "deliveries", "first_file_id", "last_file_id", F.coalesce("same", F.lit(True)).alias("identical")
    )


def text_variants(feed: DataFrame) -> DataFrame:
    """Raw spellings of gender, age group and category with their
    standardised value and line counts (one scan, partial aggregation)."""
    pairs = feed.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in retail.TEXT_COLUMNS])
        ).alias("p")
    ).select("p.*")
    return (
        pairs.groupBy("column_name", "raw_value")
        .agg(_rows().alias("lines"))
        .select("column_name", "raw_value", C.standardize_text("raw_value").alias("standardized"), "lines")
    )


def date_formats(feed: DataFrame) -> DataFrame:
    """Per file: day-first, month-first, unparsed and missing dates."""
    d = C.parse_sale_date("date")
    raw = F.col("date")
    dash = raw.contains("-")
    return feed.groupBy("file_id").agg(
        F.count_if(d.isNotNull() & dash).alias("day_first"),
        F.count_if(d.isNotNull() & ~dash).alias("month_first"),
        F.count_if(raw.isNotNull() & d.isNull()).alias("unparsed"),
        F.count_if(raw.isNull()).alias("missing"),
    )


def load_status(files: DataFrame, log: DataFrame) -> DataFrame:
    """Per delivered file: loader attempts, latest state and whether it is pending."""
    ev = F.col("event")
    per_file = log.groupBy("file_id").agg(
        F.count_distinct(F.when(ev == "started", F.col("run_id"))).alias("attempts"),
        F.bool_or(ev == "done").alias("_done"),
        F.bool_or(ev == "failed").alias("_failed"),
        F.bool_or(ev == "started").alias("_started"),
        F.max("logged_at").alias("last_event_at"),
    )
    j = files.select("file_id").join(per_file, "file_id", "left")
    state = (
        F.when(F.col("_done"), "done")
        .when(F.col("_failed"), "failed")
        .when(F.col("_started"), "started")
        .otherwise("never")
    )
    return j.select(
        "file_id",
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        state.alias("state"),
        "last_event_at",
        (state != "done").alias("pending"),
    )


def approx_ids_per_file(feed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per file: exact line count and an HLL++ estimate of distinct ids."""
    return feed.groupBy("file_id").agg(
        _rows().alias("lines"), F.approx_count_distinct("transaction_id", rsd).alias("approx_ids")
    )


def frequent_values(feed: DataFrame, column: str = "product_category", min_share: float = 0.01) -> DataFrame:
    """Raw values carried by at least ``min_share`` of all lines.

    Counts are exact (partial aggregation keeps hot values cheap); the line
    total is a scalar subquery, so no join or single-task window is needed.
    """
    total = feed.select(_rows()).scalar()
    counts = feed.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("raw_value")).agg(_rows().alias("approx_lines"))
    return counts.where(F.col("approx_lines") >= total * min_share).withColumn(
        "approx_share", F.col("approx_lines") / total
    )


# --- jobs over the stored tables -------------------------------------------


def _feed(spark, data_dir):
    return tables.input_table(spark, data_dir, "txn_feed")


def _files(spark, data_dir):
    return tables.input_table(spark, data_dir, "feed_files")


def feed_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return header_report(_files(spark, data_dir))


def feed_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return control_totals(_files(spark, data_dir), _feed(spark, data_dir))


def feed_duplicate_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_ids(feed_lines(spark, data_dir))


def feed_dedupe_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_per_file(feed_lines(spark, data_dir))


def feed_exact_row_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_row_dedupe(feed_lines(spark, data_dir))


def feed_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the feed in one pass: the lines are written once, partitioned
    by outcome, so ``outcome=quarantined`` holds the quarantine table and
    ``outcome=loadable`` the lines that go on to load; returns the
    quarantine."""
    root = tables.work_dir(spark, "feed_quarantine")
    marked = quarantine(feed_lines(spark, data_dir), _files(spark, data_dir)).withColumn(
        "outcome", F.when(F.size("reasons") > 0, "quarantined").otherwise("loadable")
    )
    marked.write.partitionBy("outcome").parquet(f"{root}/feed_lines")
    return spark.read.schema(marked.schema).parquet(f"{root}/feed_lines").where("outcome = 'quarantined'").drop("outcome")


def late_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return late_lines(_feed(spark, data_dir), _files(spark, data_dir))


def future_dated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return future_lines(_feed(spark, data_dir), _files(spark, data_dir))


def redelivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return redeliveries(_files(spark, data_dir), feed_lines(spark, data_dir))


def text_variant_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return text_variants(_feed(spark, data_dir))


def date_format_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return date_formats(_feed(spark, data_dir))


def load_status_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_status(_files(spark, data_dir), tables.input_table(spark, data_dir, "load_log"))


def approx_distinct_ids_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_ids_per_file(_feed(spark, data_dir))


def approx_frequent_raw_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_values(_feed(spark, data_dir))


# --- the same audits in SQL, for checking ------------------------------------

_NORM = "list_transform(string_split(header_text, ','), lambda n: replace(replace(lower(trim(n)), ' ', '_'), '/', '_'))"
_REQ = "['transaction_id','date','gender','age','age_group','product_category','quantity','price_per_unit','total_amount']"

FEED_HEADER_CHECK_SQL = f"""
WITH n AS (SELECT file_id, {_NORM} AS names FROM feed_files),
m AS (
  SELECT file_id, names,
    list_filter({_REQ}, lambda r: NOT list_contains(names, r)) AS missing_columns,
    list_filter(list_distinct_ordered, lambda x: len(list_filter(names, lambda y: y = x)) > 1) AS duplicate_columns,
    list_filter(list_distinct_ordered, lambda x: NOT list_contains({_REQ}, x)) AS extra_columns
  FROM (SELECT *, list_filter(names, lambda x, i: list_position(names, x) = i) AS list_distinct_ordered FROM n)
)
SELECT file_id, names AS normalized_columns, missing_columns, duplicate_columns, extra_columns,
       CASE WHEN len(missing_columns) > 0 OR len(duplicate_columns) > 0 THEN 'rejected' ELSE 'accepted' END AS status
FROM m
"""

FEED_CONTROL_TOTALS_SQL = """
SELECT f.file_id, f.file_name, f.declared_rows, coalesce(c.n, 0) AS delivered_rows,
       coalesce(c.n, 0) - f.declared_rows AS difference,
       CASE WHEN f.declared_rows IS NULL THEN 'unknown' WHEN coalesce(c.n, 0) = f.declared_rows THEN 'match' ELSE 'mismatch' END AS status
FROM feed_files f LEFT JOIN (SELECT file_id, count(*) AS n FROM txn_feed GROUP BY file_id) c USING (file_id)
"""

FEED_DUPLICATE_IDS_SQL = """
SELECT file_id, transaction_id, count(*) AS line_count,
       count(DISTINCT (date, gender, age, age_group, product_category, quantity, price_per_unit, total_amount, store_code)) AS distinct_versions,
       count(DISTINCT (date, gender, age, age_group, product_category, quantity, price_per_unit, total_amount, store_code)) > 1 AS conflicting
FROM txn_feed WHERE transaction_id IS NOT NULL GROUP BY file_id, transaction_id HAVING count(*) >= 2
"""

FEED_DEDUPE_BY_KEY_SQL = """
SELECT transaction_id, file_id, date, gender, age, age_group, product_category, quantity, price_per_unit, total_amount, store_code
FROM (
  SELECT *, row_number() OVER (PARTITION BY file_id, transaction_id ORDER BY date ASC NULLS LAST, gender ASC NULLS LAST,
    age ASC NULLS LAST, age_group ASC NULLS LAST, product_category ASC NULLS LAST, quantity ASC NULLS LAST,
    price_per_unit ASC NULLS LAST, total_amount ASC NULLS LAST, store_code ASC NULLS LAST) AS rn
  FROM txn_feed
) WHERE rn = 1
"""

FEED_EXACT_ROW_DEDUPE_SQL = """
SELECT transaction_id, file_id, date, gender, age, age_group, product_category, quantity, price_per_unit, total_amount, store_code,
       count(*) AS copies
FROM txn_feed GROUP BY ALL
"""

_TYPED_COLS = r"""
    CASE WHEN regexp_matches(date, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$') THEN try_strptime(date, '%d-%m-%Y')::DATE
         WHEN regexp_matches(date, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN try_strptime(date, '%m/%d/%Y')::DATE END AS t_date,
    TRY_CAST(regexp_extract(age, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS t_age,
    TRY_CAST(regexp_extract(quantity, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS t_quantity,
    TRY_CAST(regexp_extract(price_per_unit, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS t_price,
    TRY_CAST(regexp_extract(total_amount, '^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$', 1) AS INTEGER) AS t_total
"""

FEED_QUARANTINE_SQL = f"""
WITH h AS ({FEED_HEADER_CHECK_SQL}),
t AS (SELECT l.*, h.status, {_TYPED_COLS} FROM txn_feed l LEFT JOIN h USING (file_id)),
r AS (
  SELECT *, list_filter([
      CASE WHEN status = 'rejected' THEN 'file_rejected' END,
      CASE WHEN transaction_id IS NULL THEN 'null_id' END,
      CASE WHEN t_date IS NULL THEN 'bad_date' END,
      CASE WHEN coalesce(t_age <= 0, true) THEN 'bad_age' END,
      CASE WHEN coalesce(t_quantity <= 0, true) THEN 'bad_quantity' END,
      CASE WHEN coalesce(t_price <= 0, true) THEN 'bad_price' END,
      CASE WHEN total_amount IS NOT NULL AND t_total IS NULL THEN 'bad_total' END], lambda x: x IS NOT NULL) AS reasons
  FROM t
)
SELECT transaction_id, file_id, date, gender, age, age_group, product_category, quantity, price_per_unit, total_amount, store_code, reasons
FROM r WHERE len(reasons) > 0
"""

LATE_FEED_LINES_SQL = f"""
SELECT file_id, transaction_id, t_date AS sale_date, business_date, CAST(business_date - t_date AS INTEGER) AS days_late
FROM (SELECT l.*, f.business_date, {_TYPED_COLS} FROM txn_feed l JOIN feed_files f USING (file_id) WHERE f.batch_kind = 'incremental')
WHERE t_date < business_date
"""

FUTURE_DATED_LINES_SQL = f"""
SELECT file_id, transaction_id, t_date AS sale_date, delivered_date, CAST(t_date - delivered_date AS INTEGER) AS days_ahead
FROM (SELECT l.*, CAST(timezone('UTC', f.delivered_at) AS DATE) AS delivered_date, {_TYPED_COLS}
      FROM txn_feed l JOIN feed_files f USING (file_id))
WHERE t_date > delivered_date
"""

REDELIVERED_FILES_SQL = """
WITH names AS (
  SELECT file_name, count(*) AS deliveries,
         arg_min(file_id, (delivered_at, file_id)) AS first_file_id,
         arg_max(file_id, (delivered_at, file_id)) AS last_file_id
  FROM feed_files GROUP BY file_name HAVING count(*) >= 2
),
per AS (
  SELECT f.file_name, f.file_id,
         list_sort(list((l.transaction_id, l.date, l.gender, l.age, l.age_group, l.product_category, l.quantity,
                         l.price_per_unit, l.total_amount, l.store_code)::VARCHAR)) AS lines
  FROM feed_files f LEFT JOIN txn_feed l USING (file_id)
  WHERE f.file_name IN (SELECT file_name FROM names)
  GROUP BY f.file_name, f.file_id
)
SELECT n.file_name, n.deliveries, n.first_file_id, n.last_file_id,
       (SELECT count(DISTINCT lines) FROM per p WHERE p.file_name = n.file_name) = 1 AS identical
FROM names n
"""

TEXT_VARIANT_AUDIT_SQL = """
SELECT column_name, raw_value, upper(trim(raw_value, ' ')) AS standardized, count(*) AS lines FROM (
  SELECT 'gender' AS column_name, gender AS raw_value FROM txn_feed
  UNION ALL SELECT 'age_group', age_group FROM txn_feed
  UNION ALL SELECT 'product_category', product_category FROM txn_feed
) GROUP BY column_name, raw_value
"""

DATE_FORMAT_MIX_SQL = f"""
SELECT file_id,
  count(*) FILTER (WHERE t_date IS NOT NULL AND contains(date, '-')) AS day_first,
  count(*) FILTER (WHERE t_date IS NOT NULL AND NOT contains(date, '-')) AS month_first,
  count(*) FILTER (WHERE date IS NOT NULL AND t_date IS NULL) AS unparsed,
  count(*) FILTER (WHERE date IS NULL) AS missing
FROM (SELECT *, {_TYPED_COLS} FROM txn_feed) GROUP BY file_id
"""

LOAD_STATUS_BY_FILE_SQL = """
WITH g AS (
  SELECT file_id, count(DISTINCT run_id) FILTER (WHERE event = 'started') AS attempts,
         bool_or(event = 'done') AS d, bool_or(event = 'failed') AS fl, bool_or(event = 'started') AS s,
         max(logged_at) AS last_event_at
  FROM load_log GROUP BY file_id
)
SELECT f.file_id, coalesce(g.attempts, 0) AS attempts,
       CASE WHEN g.d THEN 'done' WHEN g.fl THEN 'failed' WHEN g.s THEN 'started' ELSE 'never' END AS state,
       g.last_event_at, NOT coalesce(g.d, false) AS pending
FROM feed_files f LEFT JOIN g USING (file_id)
"""

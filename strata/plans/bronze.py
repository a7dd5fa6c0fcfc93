"""Bronze: raw sale lines upserted by transaction id.

A batch is the lines of accepted files (header check), reduced to one line
per transaction id, with the NULL id counting as one id.  The survivor is
the line of the file delivered last (ties: larger file id) and, within that
file, the line whose business fields sort first by code point with NULL
last.  Business fields stay raw text; the audit columns record the load
time and the file's name.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..functions import cleaning as C
from ..operators.dedupe import ascending_nulls_last, keep_first
from ..operators.headers import accepted_files
from ..operators.joins import BROADCAST_KEYS_MAX_ROWS, checked_broadcast
from ..operators.keys import dense_keys
from ..operators.merge import upsert
from ..sources import tables

UTC = dt.timezone.utc
INITIAL_LOAD_AT = dt.datetime(2024, 1, 1, tzinfo=UTC)
MERGE_AT = dt.datetime(2024, 7, 1, tzinfo=UTC)
AS_OF_INSTANT = dt.datetime(2024, 4, 1, tzinfo=UTC)

def _later_files_first() -> list[Column]:
    """Files delivered later first; ties broken by the larger file id."""
    return [F.col("delivered_at").desc(), F.col("file_id").desc()]


def batch_lines(feed: DataFrame, files: DataFrame, kind: str | None = None) -> DataFrame:
    """Lines of accepted files, optionally of one batch kind, each with its
    file's name, kind and delivery time.  The manifest side has one row per
    file and is broadcast once its size is checked."""
    f = accepted_files(files)
    if kind is not None:
        f = f.where(F.col("batch_kind") == kind)
    f = f.select("file_id", "file_name", "batch_kind", "delivered_at")
    return feed.join(checked_broadcast(f), "file_id")


def reduce_batch(lines: DataFrame) -> DataFrame:
    """One line per transaction id (NULL as one id) by the survivor rule."""
    return keep_first(lines, ["transaction_id"], _later_files_first() + ascending_nulls_last(retail.BUSINESS_FIELDS))


def stamp(lines: DataFrame, at: dt.datetime | Column | None = None) -> DataFrame:
    """Bronze rows: the raw fields, the load time (``at``, or the file's
    delivery time when None) and the file's name."""
    ts = F.col("delivered_at") if at is None else (at if isinstance(at, Column) else C.run_timestamp(at))
    return lines.select(
        *retail.REQUIRED_COLUMNS,
        ts.cast("timestamp").alias("ingestion_timestamp"),
        F.col("file_name").alias("source_file"),
    )


def last_lines(lines: DataFrame, initial_first: bool = True) -> DataFrame:
    """The line that each non-NULL id ends with after all files were applied;
    initial files count as applied before the others."""
    initial = [(F.col("batch_kind") == "initial").asc()] if initial_first else []
    order = initial + _later_files_first() + ascending_nulls_last(retail.BUSINESS_FIELDS)
    return keep_first(lines.where(F.col("transaction_id").isNotNull()), ["transaction_id"], order)


def replay_reduce(lines: DataFrame, initial_as_one_batch: bool = True) -> DataFrame:
    """What applying batches one after another in delivery order leaves,
    computed in one pass.

    Each incremental file is its own batch; initial files form one batch
    applied first.  Upserts replace every column, so a non-NULL id ends with
    its line from the last batch holding it; NULL ids never match, so each
    batch with a NULL-id line leaves one row of its own.  Both are top-1
    selections, which Spark pre-reduces per partition before shuffling.
    """
    is_initial = F.col("batch_kind") == "initial"
    fields = ascending_nulls_last(retail.BUSINESS_FIELDS)
    keyed = last_lines(lines, initial_as_one_batch)
    batch = F.when(is_initial, F.lit(-1)).otherwise(F.col("file_id")) if initial_as_one_batch else F.col("file_id")
    unkeyed = keep_first(
        lines.where(F.col("transaction_id").isNull()).withColumn("_batch", batch), ["_batch"], _later_files_first() + fields
    ).drop("_batch")
    return keyed.unionByName(unkeyed)


def initial_load(
    spark: SparkSession, feed: DataFrame, files: DataFrame, bronze_path: str, at: dt.datetime = INITIAL_LOAD_AT
) -> DataFrame:
    """Create Bronze from the initial files if no table exists yet; a later
    run finds it present, writes nothing and returns it unchanged."""
    if not tables.table_exists(spark, bronze_path):
        batch = stamp(reduce_batch(batch_lines(feed, files, "initial")), at)
        tables.write_if_absent(batch, bronze_path)
    return tables.read_table(spark, bronze_path)


def incremental_batch(feed: DataFrame, files: DataFrame, at: dt.datetime = MERGE_AT) -> DataFrame:
    """All accepted incremental files as one batch, one line per id; the
    initial files where no incremental one was delivered."""
    kind = "initial" if files.where("batch_kind = 'incremental'").isEmpty() else "incremental"
    return stamp(reduce_batch(batch_lines(feed, files, kind)), at)


def incremental_merge(
    spark: SparkSession,
    feed: DataFrame,
    files: DataFrame,
    bronze_path: str,
    out_path: str | None = None,
    at: dt.datetime = MERGE_AT,
) -> DataFrame:
    """Upsert the incremental batch into the stored Bronze table.

    The batch is materialised once and, when its keys are few enough,
    they are broadcast, so the stored Bronze streams through the anti join
    unshuffled.  The new table is materialised completely before the stored
    one (at ``out_path``, by default in place) is replaced."""
    # Computed once for both uses; the survivor order is total, so a lost
    # cached block is recomputed to the same rows.
    batch = incremental_batch(feed, files, at).persist()
    try:
        return merge_batch(spark, batch, bronze_path, out_path)
    finally:
        batch.unpersist()


def merge_batch(spark: SparkSession, batch: DataFrame, bronze_path: str, out_path: str | None = None) -> DataFrame:
    """Upsert a materialised batch, one row for each id, into the stored table."""
    merged = upsert(tables.read_table(spark, bronze_path), batch, retail.KEY, check_unique=False, broadcast_keys_max_rows=BROADCAST_KEYS_MAX_ROWS)
    tables.replace_table(merged, out_path or bronze_path)
    return tables.read_table(spark, out_path or bronze_path)


def _one_row(*frames: DataFrame) -> DataFrame:
    """Put one-row aggregates with distinct columns side by side without a join."""
    cols = [c for f in frames for c in f.columns]
    u = frames[0]
    for f in frames[1:]:
        u = u.unionByName(f, allowMissingColumns=True)
    return u.agg(*[F.max(c).alias(c) for c in cols])


def merge_summary(batch: DataFrame, bronze: DataFrame, max_rows: int = BROADCAST_KEYS_MAX_ROWS) -> DataFrame:
    """Counts of what the upsert does: inserted, updated, unchanged,
    appended NULL-id rows and untouched Bronze rows.

    Bronze is scanned once, left-joined to the (materialised, then
    broadcast when small) batch, so the large side is never shuffled;
    inserts are the batch ids that found no Bronze row."""
    k = F.col("transaction_id")
    batch = tables.stored(batch, "merge-batch")
    b = batch.where(k.isNotNull()).select(
        "transaction_id", *[F.col(c).alias(f"b_{c}") for c in retail.BUSINESS_FIELDS], F.lit(True).alias("_b")
    )
    j = bronze.select("transaction_id", *retail.BUSINESS_FIELDS).join(checked_broadcast(b, max_rows), "transaction_id", "left")
    same = None
    for c in retail.BUSINESS_FIELDS:
        e = F.col(c).eqNullSafe(F.col(f"b_{c}"))
        same = e if same is None else same & e
    hit = F.col("_b").isNotNull()
    t_stats = j.agg(
        F.count_if(hit & ~same).alias("updated"),
        F.count_if(hit & same).alias("unchanged"),
        F.count_distinct(F.when(hit, k)).alias("_matched_ids"),
        F.count_if(~hit).alias("untouched"),
    )
    b_stats = batch.agg(
        F.count(F.lit(1)).alias("batch_rows"),
        F.count_if(k.isNotNull()).alias("_batch_ids"),
        F.count_if(k.isNull()).alias("null_key_appended"),
    )
    row = _one_row(b_stats, t_stats)
    return row.select(
        "batch_rows",
        (F.col("_batch_ids") - F.col("_matched_ids")).alias("inserted"),
        "updated",
        "unchanged",
        F.least(F.col("null_key_appended"), F.lit(1)).cast("long").alias("null_key_appended"),
        "untouched",
    )


def full_replay(feed: DataFrame, files: DataFrame, until: dt.datetime | None = None) -> DataFrame:
    """Bronze rebuilt by replaying every accepted file in delivery order
    (optionally only files delivered by ``until``), each batch stamped
    with its file's delivery time."""
    lines = batch_lines(feed, files)
    if until is not None:
        lines = lines.where(F.col("delivered_at") <= F.lit(until).cast("timestamp"))
    return stamp(replay_reduce(lines))


def null_key_rows(bronze: DataFrame) -> DataFrame:
    """NULL-id Bronze rows per UTC load day, with distinct contents."""
    return (
        bronze.where(F.col("transaction_id").isNull())
        .groupBy(C.utc_date("ingestion_timestamp").alias("load_date"))
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(F.struct(*retail.BUSINESS_FIELDS)).alias("distinct_contents"))
    )


def source_lineage(bronze: DataFrame) -> DataFrame:
    """Per source file: rows supplied, NULL-id rows, first and last load time."""
    return bronze.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_id_rows"),
        F.min("ingestion_timestamp").alias("first_loaded"),
        F.max("ingestion_timestamp").alias("last_loaded"),
    )


def transaction_keys(bronze: DataFrame, silver: DataFrame, history: DataFrame) -> DataFrame:
    """Dense keys 1..N over every distinct non-NULL id of the three tables,
    with where each id occurs."""
    def ids(df, flag):
        return df.where(F.col("transaction_id").isNotNull()).select("transaction_id", F.lit(flag).alias("src"))

    tagged = ids(bronze, 1).unionByName(ids(silver, 2)).unionByName(ids(history, 4))
    members = tagged.groupBy("transaction_id").agg(F.bit_or("src").alias("_src"))
    keyed = dense_keys(members, [F.col("transaction_id").asc()], "txn_key")
    return keyed.select(
        "transaction_id",
        "txn_key",
        (F.col("_src").bitwiseAND(1) > 0).alias("in_bronze"),
        (F.col("_src").bitwiseAND(2) > 0).alias("in_silver"),
        (F.col("_src").bitwiseAND(4) > 0).alias("in_history"),
    )


# --- jobs over the stored tables -------------------------------------------


def feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feed for jobs that pick lines by id."""
    return tables.spread_table(spark, data_dir, "txn_feed", ["file_id", retail.KEY])


def _files(spark, data_dir):
    return tables.input_table(spark, data_dir, "feed_files")


def _bronze_path(data_dir):
    return f"{data_dir.rstrip('/')}/bronze_txn.parquet"


def bronze_initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initial Bronze load into a new table location."""
    path = f"{tables.work_dir(spark, 'bronze_initial_load')}/bronze"
    return initial_load(spark, feed_lines(spark, data_dir), _files(spark, data_dir), path)


def bronze_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all incremental files into the stored Bronze table; the merged
    table is written to a new location, since the input is read-only."""
    out = f"{tables.work_dir(spark, 'bronze_incremental_merge')}/bronze"
    return incremental_merge(spark, feed_lines(spark, data_dir), _files(spark, data_dir), _bronze_path(data_dir), out)


def bronze_merge_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    batch = incremental_batch(feed_lines(spark, data_dir), _files(spark, data_dir))
    return merge_summary(batch, tables.input_table(spark, data_dir, "bronze_txn"))


def bronze_full_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f"{tables.work_dir(spark, 'bronze_full_replay')}/bronze"
    tables.replace_table(full_replay(feed_lines(spark, data_dir), _files(spark, data_dir)), out)
    return tables.read_table(spark, out)


def bronze_as_of_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    return full_replay(feed_lines(spark, data_dir), _files(spark, data_dir), AS_OF_INSTANT)


def bronze_null_key_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return null_key_rows(tables.input_table(spark, data_dir, "bronze_txn"))


def bronze_source_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    return source_lineage(tables.input_table(spark, data_dir, "bronze_txn"))


def dense_transaction_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return transaction_keys(
        tables.input_table(spark, data_dir, "bronze_txn"),
        tables.input_table(spark, data_dir, "silver_txn"),
        tables.input_table(spark, data_dir, "txn_history"),
    )


# --- the same jobs in SQL, for checking --------------------------------------

_ACCEPTED = """
accepted AS (
  SELECT * FROM feed_files
  WHERE len(list_filter(['transaction_id','date','gender','age','age_group','product_category','quantity','price_per_unit','total_amount'],
                        lambda r: NOT list_contains(list_transform(string_split(header_text, ','), lambda n: replace(replace(lower(trim(n)), ' ', '_'), '/', '_')), r))) = 0
    AND len(list_transform(string_split(header_text, ','), lambda n: replace(replace(lower(trim(n)), ' ', '_'), '/', '_')))
      = len(list_distinct(list_transform(string_split(header_text, ','), lambda n: replace(replace(lower(trim(n)), ' ', '_'), '/', '_'))))
)"""

_FIELD_ORDER = ("date ASC NULLS LAST, gender ASC NULLS LAST, age ASC NULLS LAST, age_group ASC NULLS LAST, "
                "product_category ASC NULLS LAST, quantity ASC NULLS LAST, price_per_unit ASC NULLS LAST, total_amount ASC NULLS LAST")

BRONZE_INITIAL_LOAD_SQL = f"""
WITH {_ACCEPTED},
lines AS (SELECT l.*, a.file_name, a.delivered_at FROM txn_feed l JOIN accepted a USING (file_id) WHERE a.batch_kind = 'initial'),
r AS (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at DESC, file_id DESC, {_FIELD_ORDER}) AS rn FROM lines)
SELECT transaction_id, date, gender, age, age_group, product_category, quantity, price_per_unit, total_amount,
       TIMESTAMPTZ '2024-01-01 00:00:00+00' AS ingestion_timestamp, file_name AS source_file
FROM r WHERE rn = 1
"""

_INCREMENTAL_BATCH = f"""
{_ACCEPTED},
lines AS (SELECT l.*, a.file_name, a.delivered_at FROM txn_feed l JOIN accepted a USING (file_id) WHERE a.batch_kind = 'incremental'),
batch AS (
  SELECT transaction_id, date, gender, age, age_group, product_category, quantity, price_per_unit, total_amount,
         TIMESTAMPTZ '2024-07-01 00:00:00+00' AS ingestion_timestamp, file_name AS source_file
  FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at DESC, file_id DESC, {_FIELD_ORDER}) AS rn FROM lines)
  WHERE rn = 1
)"""

BRONZE_INCREMENTAL_MERGE_SQL = f"""
WITH {_INCREMENTAL_BATCH}
SELECT * FROM bronze_txn t
WHERE t.transaction_id IS NULL OR t.transaction_id NOT IN (SELECT transaction_id FROM batch WHERE transaction_id IS NOT NULL)
UNION ALL SELECT * FROM batch
"""

BRONZE_MERGE_SUMMARY_SQL = f"""
WITH {_INCREMENTAL_BATCH},
j AS (
  SELECT b.transaction_id AS bid, t.transaction_id AS tid,
         (b.date IS NOT DISTINCT FROM t.date AND b.gender IS NOT DISTINCT FROM t.gender AND b.age IS NOT DISTINCT FROM t.age
          AND b.age_group IS NOT DISTINCT FROM t.age_group AND b.product_category IS NOT DISTINCT FROM t.product_category
          AND b.quantity IS NOT DISTINCT FROM t.quantity AND b.price_per_unit IS NOT DISTINCT FROM t.price_per_unit
          AND b.total_amount IS NOT DISTINCT FROM t.total_amount) AS same
  FROM (SELECT * FROM batch WHERE transaction_id IS NOT NULL) b
  FULL JOIN (SELECT * FROM bronze_txn WHERE transaction_id IS NOT NULL) t ON b.transaction_id = t.transaction_id
)
SELECT (SELECT count(*) FROM batch) AS batch_rows,
       (SELECT count(*) FROM j WHERE bid IS NOT NULL AND tid IS NULL) AS inserted,
       (SELECT count(*) FROM j WHERE bid IS NOT NULL AND tid IS NOT NULL AND NOT same) AS updated,
       (SELECT count(*) FROM j WHERE bid IS NOT NULL AND tid IS NOT NULL AND same) AS unchanged,
       (SELECT CAST(count(*) > 0 AS BIGINT) FROM batch WHERE transaction_id IS NULL) AS null_key_appended,
       (SELECT count(*) FROM j WHERE bid IS NULL) + (SELECT count(*) FROM bronze_txn WHERE transaction_id IS NULL) AS untouched
"""


def _replay_sql(where: str) -> str:
    return f"""
WITH {_ACCEPTED},
lines AS (SELECT l.*, a.file_name, a.delivered_at, a.batch_kind FROM txn_feed l JOIN accepted a USING (file_id) {where}),
keyed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id
      ORDER BY CASE WHEN batch_kind = 'initial' THEN 0 ELSE 1 END DESC, delivered_at DESC, file_id DESC, {_FIELD_ORDER}) AS rn
    FROM lines WHERE transaction_id IS NOT NULL) WHERE rn = 1
),
unkeyed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CASE WHEN batch_kind = 'initial' THEN -1 ELSE file_id END
      ORDER BY delivered_at DESC, file_id DESC, {_FIELD_ORDER}) AS rn
    FROM lines WHERE transaction_id IS NULL) WHERE rn = 1
)
SELECT transaction_id, date, gender, age, age_group, product_category, quantity, price_per_unit, total_amount,
       delivered_at AS ingestion_timestamp, file_name AS source_file
FROM (SELECT * FROM keyed UNION ALL SELECT * FROM unkeyed)
"""


BRONZE_FULL_REPLAY_SQL = _replay_sql("")
BRONZE_AS_OF_REPLAY_SQL = _replay_sql("WHERE a.delivered_at <= TIMESTAMPTZ '2024-04-01 00:00:00+00'")

BRONZE_NULL_KEY_ROWS_SQL = """
SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS load_date, count(*) AS rows,
       count(DISTINCT (date, gender, age, age_group, product_category, quantity, price_per_unit, total_amount)) AS distinct_contents
FROM bronze_txn WHERE transaction_id IS NULL GROUP BY 1
"""

BRONZE_SOURCE_LINEAGE_SQL = """
SELECT source_file, count(*) AS rows, count(*) FILTER (WHERE transaction_id IS NULL) AS null_id_rows,
       min(ingestion_timestamp) AS first_loaded, max(ingestion_timestamp) AS last_loaded
FROM bronze_txn GROUP BY source_file
"""

DENSE_TRANSACTION_KEYS_SQL = """
WITH ids AS (
  SELECT transaction_id, bool_or(s = 1) AS in_bronze, bool_or(s = 2) AS in_silver, bool_or(s = 3) AS in_history FROM (
    SELECT transaction_id, 1 AS s FROM bronze_txn UNION ALL SELECT transaction_id, 2 FROM silver_txn
    UNION ALL SELECT transaction_id, 3 FROM txn_history
  ) WHERE transaction_id IS NOT NULL GROUP BY transaction_id
)
SELECT transaction_id, CAST(row_number() OVER (ORDER BY transaction_id) AS BIGINT) AS txn_key, in_bronze, in_silver, in_history FROM ids
"""

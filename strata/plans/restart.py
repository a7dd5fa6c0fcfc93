"""Resuming the Bronze loader after a stop, driven by its event log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..operators.headers import header_checks
from ..operators.joins import BROADCAST_KEYS_MAX_ROWS, checked_broadcast
from ..operators.merge import upsert
from ..sources import tables
from .bronze import MERGE_AT, feed_lines, replay_reduce, stamp

LOG_COLUMNS = ("file_id", "run_id", "event", "logged_at", "message")
#: Note in the Bronze table of the files that this loader has put into it.
APPLIED = "applied_files"


def pending_files(files: DataFrame, log: DataFrame) -> DataFrame:
    """Manifest rows with no 'done' event; failed and merely started files
    are pending."""
    done = log.where(F.col("event") == "done").select("file_id")
    return files.join(done, "file_id", "left_anti")


def _events(files: DataFrame, run_id: int, event: str, message: str | None = None) -> DataFrame:
    return files.select(
        F.col("file_id"),
        F.lit(run_id).cast("long").alias("run_id"),
        F.lit(event).alias("event"),
        F.current_timestamp().alias("logged_at"),
        F.lit(message).cast("string").alias("message"),
    )


def _applied(files: DataFrame, before: DataFrame | None) -> DataFrame:
    ids = files.select("file_id")
    return ids if before is None else before.union(ids).distinct()


def apply_pending(
    spark: SparkSession,
    feed: DataFrame,
    files: DataFrame,
    bronze_path: str,
    log_path: str,
    out_path: str | None = None,
    at: dt.datetime = MERGE_AT,
    one_file_at_a_time: bool = False,
) -> DataFrame:
    """Apply every pending file to Bronze in delivery order and log it.

    Each pending file is its own batch: reduced to one line per id by the
    within-file survivor rule, then upserted with load time ``at``.  The
    batches are applied as one order-aware upsert, which leaves exactly what
    applying them one after another would (the last file holding an id
    wins; each file's NULL-id line appends a row), with one rewrite of
    Bronze instead of one per file.

    With ``one_file_at_a_time`` each file is instead upserted and stored on
    its own, with its 'done' event written right after its replacement, so
    a stop loses at most the file in flight; it rewrites Bronze once per
    file.

    Logging per file: 'started' before the rewrite; 'done' after the new
    Bronze is stored, or 'failed' with the error.  Files whose header is
    rejected are logged 'failed' and skipped.  Bronze is replaced only once
    the new table is whole, so it stays readable if the run stops.  The new
    table notes which files it holds, in the same step; those and files
    already 'done' are skipped on the next run, so none is applied twice.
    """
    log = tables.read_table(spark, log_path)
    pending = pending_files(files, log)
    applied = tables.read_note(spark, bronze_path, APPLIED)
    if applied is not None:
        pending = pending.join(applied, "file_id", "left_anti")
    checked = header_checks(pending)
    accepted = checked.where(F.col("status") == "accepted").select(*files.columns)
    rejected = checked.where(F.col("status") == "rejected").select(*files.columns)
    out = out_path or bronze_path
    if accepted.isEmpty():
        if out != bronze_path:
            tables.replace_table(tables.read_table(spark, bronze_path), out)
        return tables.read_table(spark, out)
    run_id = (log.agg(F.max("run_id")).first()[0] or 0) + 1
    tables.append_table(_events(rejected, run_id, "failed", "header rejected"), log_path)
    if one_file_at_a_time:
        return _apply_each(spark, feed, accepted, bronze_path, log_path, out, run_id, at)
    tables.append_table(_events(accepted, run_id, "started"), log_path)
    try:
        lines = feed.join(checked_broadcast(accepted.select("file_id", "file_name", "batch_kind", "delivered_at")), "file_id")
        batch = stamp(replay_reduce(lines, initial_as_one_batch=False), at).persist()
        merged = upsert(
            tables.read_table(spark, bronze_path), batch, retail.KEY, check_unique=False,
            broadcast_keys_max_rows=BROADCAST_KEYS_MAX_ROWS,
        )
        tables.replace_table(merged, out, {APPLIED: _applied(accepted, applied)})
        batch.unpersist()
    except Exception as err:
        tables.append_table(_events(accepted, run_id, "failed", str(err)), log_path)
        raise
    tables.append_table(_events(accepted, run_id, "done"), log_path)
    return tables.read_table(spark, out)


def _apply_each(spark, feed, accepted, bronze_path, log_path, out, run_id, at) -> DataFrame:
    """Upsert pending files one by one in delivery order, logging each."""
    manifest = accepted.select("file_id", "file_name", "batch_kind", "delivered_at")
    order = [r["file_id"] for r in manifest.orderBy("delivered_at", "file_id").select("file_id").collect()]
    current = bronze_path
    for fid in order:
        one = manifest.where(F.col("file_id") == fid)
        tables.append_table(_events(one, run_id, "started"), log_path)
        try:
            lines = feed.where(F.col("file_id") == fid).join(F.broadcast(one), "file_id")
            batch = stamp(replay_reduce(lines, initial_as_one_batch=False), at).persist()
            merged = upsert(
                tables.read_table(spark, current), batch, retail.KEY, check_unique=False,
                broadcast_keys_max_rows=BROADCAST_KEYS_MAX_ROWS,
            )
            tables.replace_table(merged, out, {APPLIED: _applied(one, tables.read_note(spark, current, APPLIED))})
            batch.unpersist()
        except Exception as err:
            tables.append_table(_events(one, run_id, "failed", str(err)), log_path)
            raise
        tables.append_table(_events(one, run_id, "done"), log_path)
        current = out
    return tables.read_table(spark, out)


def restart_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume from the stored log and Bronze; the log and the new Bronze
    live in a new folder, seeded with the stored log."""
    root = tables.work_dir(spark, "restart_pending_files")
    log_path = f"{root}/load_log"
    tables.append_table(tables.input_table(spark, data_dir, "load_log").select(*LOG_COLUMNS), log_path)
    return apply_pending(
        spark,
        feed_lines(spark, data_dir),
        tables.input_table(spark, data_dir, "feed_files"),
        f"{data_dir.rstrip('/')}/bronze_txn.parquet",
        log_path,
        f"{root}/bronze",
    )


_FIELD_ORDER = ("date ASC NULLS LAST, gender ASC NULLS LAST, age ASC NULLS LAST, age_group ASC NULLS LAST, "
                "product_category ASC NULLS LAST, quantity ASC NULLS LAST, price_per_unit ASC NULLS LAST, total_amount ASC NULLS LAST")
_NAMES = "list_transform(string_split(header_text, ','), lambda n: replace(replace(lower(trim(n)), ' ', '_'), '/', '_'))"

RESTART_PENDING_FILES_SQL = f"""
WITH pending AS (
  SELECT * FROM feed_files WHERE file_id NOT IN (SELECT file_id FROM load_log WHERE event = 'done')
),
accepted AS (
  SELECT * FROM pending
  WHERE len(list_filter(['transaction_id','date','gender','age','age_group','product_category','quantity','price_per_unit','total_amount'],
                        lambda r: NOT list_contains({_NAMES}, r))) = 0
    AND len({_NAMES}) = len(list_distinct({_NAMES}))
),
lines AS (SELECT l.*, a.file_name, a.delivered_at FROM txn_feed l JOIN accepted a USING (file_id)),
keyed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY delivered_at DESC, file_id DESC, {_FIELD_ORDER}) AS rn
                 FROM lines WHERE transaction_id IS NOT NULL) WHERE rn = 1
),
unkeyed AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY file_id ORDER BY {_FIELD_ORDER}) AS rn
                 FROM lines WHERE transaction_id IS NULL) WHERE rn = 1
),
batch AS (
  SELECT transaction_id, date, gender, age, age_group, product_category, quantity, price_per_unit, total_amount,
         TIMESTAMPTZ '2024-07-01 00:00:00+00' AS ingestion_timestamp, file_name AS source_file
  FROM (SELECT * FROM keyed UNION ALL SELECT * FROM unkeyed)
)
SELECT * FROM bronze_txn t
WHERE t.transaction_id IS NULL OR t.transaction_id NOT IN (SELECT transaction_id FROM batch WHERE transaction_id IS NOT NULL)
UNION ALL SELECT * FROM batch
"""

"""Streaming type-2 history: each file's cleaned lines are kept as they arrive
and update the versions of their ids, instead of a full Silver snapshot a day."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..functions import cleaning as C
from ..operators.dedupe import ascending_nulls_last, keep_first
from ..operators.headers import accepted_files
from ..operators.scd2 import scd2_changed
from ..plans.silver import passes_filters, typed_columns
from ..sources import tables
from .landing import FILES_PER_BATCH, line_stream, run_to_end


def cleaned_snapshot(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The lines of each file as Silver rows: one line per file and id by the
    within-file survivor rule, then typed, filled, filtered and enriched, with the
    file's delivery as load time and its UTC delivery day as run date."""
    return _cleaned(lines, manifest).drop("file_id")


def _cleaned(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    j = lines.join(manifest, "file_id")
    later_first = [F.col("delivered_at").desc()]
    j = keep_first(j, ["file_id", "transaction_id"], later_first + ascending_nulls_last(retail.BUSINESS_FIELDS))
    run_day = C.utc_date("delivered_at")
    typed = j.withColumns(typed_columns(j)).fillna(0, subset=list(retail.FILL_ZERO_COLUMNS)).where(passes_filters())
    return typed.select(
        "transaction_id", "date", "gender", "age", "age_group", "product_category", "quantity",
        "price_per_unit", "total_amount",
        F.col("delivered_at").alias("ingestion_timestamp"),
        F.col("file_name").alias("source_file"),
        C.price_category("price_per_unit").alias("price_category"),
        C.purchase_type("total_amount").alias("purchase_type"),
        run_day.alias("processing_date"),
        F.datediff(run_day, F.col("date")).alias("days_since_purchase"),
        "file_id",
    )


def _updated(versions: Column, opened: Column) -> Column:
    """An id's ``versions`` after a delivery whose row would open ``opened``."""
    day = opened["start_date"]
    later = F.exists(versions, lambda v: F.coalesce(v["start_date"] > day, F.lit(False)) | F.coalesce(v["end_date"] > day, F.lit(False)))
    active = lambda v: F.coalesce(v["is_active"], F.lit(False))
    changed = lambda v: scd2_changed([v[c] for c in retail.TRACKED_COLUMNS], [opened[c] for c in retail.TRACKED_COLUMNS])
    closed = F.transform(
        versions, lambda v: F.when(active(v) & changed(v), v.withField("end_date", day).withField("is_active", F.lit(False))).otherwise(v)
    )
    return (
        F.when(later, versions)
        .when(F.exists(versions, lambda v: active(v) & ~changed(v)), closed)
        .otherwise(F.concat(closed, F.array(opened)))
    )


def update_in_turn(history: DataFrame, changes: DataFrame) -> DataFrame:
    """``history`` after the cleaned rows of ``changes``, batch after batch.

    ``changes`` has the columns of Silver and ``batch``, whose values sort in the order of the updates; a
    batch holds a non-NULL id once.  Each row updates its id's versions as the
    daily run does, with its own processing date as run date.  A row is left out
    if its id has a version that starts or ends later, since an older delivery
    must not close what came after it.  Rows without an id open a version each.

    Only ids that have changes are grouped; all others pass through.
    """
    types, known = dict(history.dtypes), F.col(retail.KEY).isNotNull()
    made = {"start_date": F.col("processing_date"), "end_date": F.lit(None), "is_active": F.lit(True)}
    value = lambda c: made.get(c, F.col(c) if c in changes.columns else F.lit(None))
    opened = changes.select("batch", *[value(c).cast(types[c]).alias(c) for c in history.columns])

    version = F.struct(*history.columns)
    ids = changes.where(known).select(retail.KEY).distinct()
    old = history.join(ids, retail.KEY, "left_semi").groupBy(retail.KEY).agg(F.collect_list(version).alias("old"))
    new = opened.where(known).groupBy(retail.KEY).agg(F.sort_array(F.collect_list(F.struct("batch", version.alias("version")))).alias("new"))
    none = F.array().cast(old.schema["old"].dataType)
    updated = new.join(old, retail.KEY, "left").select(
        F.explode(F.aggregate("new", F.coalesce("old", none), lambda versions, row: _updated(versions, row["version"]))).alias("version")
    )
    return (
        history.join(ids, retail.KEY, "left_anti").select(history.columns)
        .unionByName(updated.select("version.*"))
        .unionByName(opened.where(~known).drop("batch"))
    )


def stream_history(
    spark: SparkSession, lines_dir: str, files: DataFrame, initial_history: str, history_root: str, checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Apply each landed incremental file to the history, starting from ``initial_history``.

    Each micro-batch writes only its files' cleaned rows, to a folder named by its
    batch id, which a replay overwrites: a stop and restart from the checkpoint
    applies every file exactly once.  At the end all changes are folded into the
    stored history file by file, those of one batch in the order of delivery; the
    history is returned (see :func:`update_in_turn`).
    """
    manifest = (
        accepted_files(files)
        .where(F.col("batch_kind") == "incremental")
        .select("file_id", "file_name", "delivered_at")
    )
    changes, current = f"{history_root}/changes", f"{history_root}/current"

    def commit(batch: DataFrame, batch_id: int) -> None:
        _cleaned(batch, manifest).write.mode("overwrite").parquet(f"{changes}/batch={batch_id}")

    run_to_end(line_stream(spark, lines_dir, files_per_batch).writeStream.foreachBatch(commit), checkpoint_dir)
    history = tables.read_table(spark, initial_history)
    if tables.path_exists(spark, changes):
        turn = F.struct("batch", "ingestion_timestamp", "file_id")
        history = update_in_turn(history, spark.read.parquet(changes).withColumn("batch", turn).drop("file_id"))
    tables.replace_table(history, current)
    return tables.read_table(spark, current)

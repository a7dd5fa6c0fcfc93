"""Streaming revenue per sale date behind a watermark of three days.

A file's watermark is the greatest sale date among kept lines of all
earlier files minus the delay, also of those in the same micro-batch; a kept
line dated before it is late: it is counted but adds no revenue.  Running totals per date live in batch-keyed
state versions; dates that fall behind the watermark leave the state and
are written out as final.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators.headers import accepted_files
from ..plans.silver import passes_filters, typed_columns
from ..sources import tables
from .landing import FILES_PER_BATCH, line_stream, run_to_end
from .versions import VersionedTable

TOTALS = ("on_time_lines", "on_time_revenue", "late_lines")


def kept_lines(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Lines of accepted incremental files, typed, filled and filtered as
    for Silver (no deduplication), with a sale date on or before the UTC
    day of delivery."""
    manifest = (
        accepted_files(files)
        .where(F.col("batch_kind") == "incremental")
        .select("file_id", "delivered_at", C.utc_date("delivered_at").alias("_delivered"))
    )
    typed = lines.join(manifest, "file_id").withColumns(typed_columns(lines))
    typed = typed.fillna(0, subset=["quantity", "price_per_unit", "total_amount"]).where(passes_filters())
    return typed.where(F.col("date").isNotNull() & (F.col("date") <= F.col("_delivered"))).select(
        "file_id", "delivered_at", F.col("date").alias("sale_date"), "total_amount"
    )


def file_totals(kept: DataFrame) -> DataFrame:
    """Lines and revenue of each file and sale date, and ``seen``: the greatest sale
    date among all files of ``kept`` delivered earlier (NULL for the first)."""
    totals = kept.groupBy("file_id", "sale_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_amount").cast("long").alias("revenue"), F.min("delivered_at").alias("delivered_at")
    )
    files = totals.groupBy("file_id").agg(F.min("delivered_at").alias("delivered_at"), F.max("sale_date").alias("newest"))
    earlier = Window.orderBy("delivered_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file of a batch
    return totals.drop("delivered_at").join(F.broadcast(files.select("file_id", F.max("newest").over(earlier).alias("seen"))), "file_id")


def _sum_totals(df: DataFrame) -> DataFrame:
    return df.groupBy("sale_date").agg(*[F.sum(c).cast("long").alias(c) for c in TOTALS])


def stream_daily_revenue(
    spark: SparkSession, lines_dir: str, files: DataFrame, out_root: str, checkpoint_dir: str, delay_days: int = 3,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    state = VersionedTable(spark, f"{out_root}/state")
    meta = VersionedTable(spark, f"{out_root}/watermark")
    final_root = f"{out_root}/final"

    def commit(batch: DataFrame, batch_id: int) -> None:
        totals = file_totals(kept_lines(batch, files)).cache()
        try:
            prev_meta = meta.read_latest(before=batch_id)
            max_seen = prev_meta.first()["max_date"] if prev_meta is not None else None
            seen = F.greatest("seen", F.lit(max_seen).cast("date"))  # NULL only if both are
            late = F.coalesce(F.col("sale_date") < F.date_sub(seen, delay_days), F.lit(False))
            count = lambda kind, value: F.sum(F.when(kind, F.col(value)).otherwise(0)).cast("long")
            per_date = totals.groupBy("sale_date").agg(
                count(~late, "lines").alias("on_time_lines"),
                count(~late, "revenue").alias("on_time_revenue"),
                count(late, "lines").alias("late_lines"),
            )
            batch_max = totals.agg(F.max("sale_date")).first()[0]
            new_max = max([d for d in (max_seen, batch_max) if d is not None], default=None)
            prev_state = state.read_latest(before=batch_id)
            merged = per_date if prev_state is None else _sum_totals(prev_state.unionByName(per_date))
            new_wm = new_max - dt.timedelta(days=delay_days) if new_max is not None else None
            behind = F.col("sale_date") < F.lit(new_wm) if new_wm is not None else F.lit(False)
            merged = merged.cache()
            merged.where(behind).write.mode("overwrite").parquet(f"{final_root}/batch={batch_id}")
            state.write(merged.where(~behind), batch_id)
            meta.write(spark.createDataFrame([(new_max,)], "max_date date"), batch_id)
            merged.unpersist()
        finally:
            totals.unpersist()

    run_to_end(line_stream(spark, lines_dir, files_per_batch).writeStream.foreachBatch(commit), checkpoint_dir)
    parts = []
    if tables.path_exists(spark, final_root):
        parts.append(tables.read_table(spark, final_root).select("sale_date", *TOTALS))
    live = state.read_latest()
    if live is not None:
        parts.append(live)
    if not parts:
        return spark.createDataFrame([], "sale_date date, on_time_lines bigint, on_time_revenue bigint, late_lines bigint")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return _sum_totals(out)

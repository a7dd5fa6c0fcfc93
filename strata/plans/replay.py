"""Rebuilding the type-2 history by replaying the daily runs.

Each day on which incremental files arrived has one run.  Replaying run by run
(merge the day's files into Bronze, rebuild Silver, update the history)
rewrites every table once per day.  The same history follows from one pass:

* A non-NULL id's Silver row only changes on a day one of its lines
  arrives, so only those (id, day) pairs can open or close versions.  They
  are reduced to one line per (id, day) by the Bronze survivor rule, typed
  and checked as Silver does, and walked in day order per id.  The walk is
  sequential by nature (a NULL category is no change, so the active version
  is not simply the previous day's row), so it folds over the id's sorted
  rows; an id holds at most one row per replay day, whatever the data volume.
* Every daily history run opens a version for each NULL-id Silver row, so
  a NULL-id line that arrives on day a yields one version on each replay
  day from a on; these are exploded over the (bounded) list of days.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..functions import cleaning as C
from ..operators.dedupe import ascending_nulls_last, keep_first
from ..operators.headers import accepted_files
from ..sources import tables
from .bronze import INITIAL_LOAD_AT, batch_lines, feed_lines
from .silver import passes_filters, typed_columns


def _silver_columns(df: DataFrame, run_day: F.Column, loaded_at: F.Column) -> DataFrame:
    """Silver rows of reduced lines, with the run date and load time given."""
    typed = df.withColumns(typed_columns(df)).fillna(0, subset=list(retail.FILL_ZERO_COLUMNS))
    return typed.select(
        "day",
        F.col("transaction_id"),
        "date", "gender", "age", "age_group", "product_category", "quantity", "price_per_unit", "total_amount",
        loaded_at.alias("ingestion_timestamp"),
        F.col("file_name").alias("source_file"),
        C.price_category("price_per_unit").alias("price_category"),
        C.purchase_type("total_amount").alias("purchase_type"),
        run_day.alias("processing_date"),
        F.datediff(run_day, F.col("date")).alias("days_since_purchase"),
        passes_filters().alias("valid_row"),
    )


def _changed(old: F.Column, new: F.Column) -> F.Column:
    """Whether a tracked column differs; a change to or from NULL is none."""
    return reduce(or_, [F.coalesce(old[c] != new[c], F.lit(False)) for c in retail.TRACKED_COLUMNS])


def _versions(silver: DataFrame) -> DataFrame:
    """The versions of each id, from its Silver row on each day one arrived."""
    days = silver.groupBy("transaction_id").agg(
        F.sort_array(F.collect_list(F.struct("processing_date", *[c for c in retail.SILVER_COLUMNS if c != "processing_date"]))).alias("days")
    )
    opened = F.aggregate(
        F.slice("days", 2, F.size("days")),
        F.slice("days", 1, 1),
        lambda kept, row: F.when(_changed(F.element_at(kept, -1), row), F.concat(kept, F.array(row))).otherwise(kept),
    )
    ends = F.slice(F.col("opened")["processing_date"], 2, F.size("opened"))
    each = days.select(opened.alias("opened")).select(ends.alias("ends"), F.posexplode("opened").alias("at", "version"))
    end = F.get("ends", F.col("at"))
    return each.select("version.*", F.col("version.processing_date").alias("start_date"), end.alias("end_date"), end.isNull().alias("is_active"))


def replay_history(feed: DataFrame, files: DataFrame) -> DataFrame:
    """The history left by one run for each UTC day on which accepted
    incremental files arrived, with that day as run date.

    The initial files are in Bronze before the first run.  Without incremental
    files there is no run, and so no history.
    """
    arrived = accepted_files(files).where("batch_kind = 'incremental'").select(C.utc_date("delivered_at").alias("day"))
    days = sorted(r[0] for r in arrived.distinct().collect())
    initial = F.col("batch_kind") == "initial"
    first = F.lit(days[0] if days else None).cast("date")
    lines = (
        batch_lines(feed, files)
        .withColumn("day", F.when(initial, first).otherwise(C.utc_date("delivered_at")))
        .where(F.col("day").isNotNull())
    )
    order = [F.col("delivered_at").desc(), F.col("file_id").desc()] + ascending_nulls_last(retail.BUSINESS_FIELDS)
    run_day = F.col("day")
    loaded_at = F.when(initial, C.run_timestamp(INITIAL_LOAD_AT)).otherwise(F.col("delivered_at"))

    keyed = keep_first(lines.where(F.col("transaction_id").isNotNull()), ["transaction_id", "day"], [initial.asc()] + order)
    versions = _versions(_silver_columns(keyed, run_day, loaded_at).where(F.col("valid_row"))).select(*retail.HISTORY_COLUMNS)

    unkeyed = keep_first(lines.where(F.col("transaction_id").isNull()), ["day", "batch_kind"], order)
    unkeyed = _silver_columns(unkeyed, run_day, loaded_at).where(F.col("valid_row"))
    later = F.filter(F.array(*[F.lit(d) for d in days]), lambda d: d >= F.col("day")) if days else F.array().cast("array<date>")
    per_run = unkeyed.withColumn("_run", F.explode(later))
    null_versions = per_run.select(
        *[c for c in retail.SILVER_COLUMNS if c not in ("processing_date", "days_since_purchase")],
        F.col("_run").alias("processing_date"),
        F.datediff(F.col("_run"), F.col("date")).alias("days_since_purchase"),
        F.col("_run").alias("start_date"),
        F.lit(None).cast("date").alias("end_date"),
        F.lit(True).alias("is_active"),
    ).select(*retail.HISTORY_COLUMNS)
    return versions.unionByName(null_versions)


def history_replay_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all daily runs into a new history table and return it."""
    out = f"{tables.work_dir(spark, 'history_replay_daily')}/history"
    tables.replace_table(
        replay_history(feed_lines(spark, data_dir), tables.input_table(spark, data_dir, "feed_files")), out
    )
    return tables.read_table(spark, out)

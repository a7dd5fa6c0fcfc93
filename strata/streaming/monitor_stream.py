"""Streaming monitor of arriving files: header verdict, line counts,
control totals, NULL ids and delivery lag, with an alert per rejected or
mismatched file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions import cleaning as C
from ..operators.headers import header_checks
from ..sources import tables
from .landing import FILES_PER_BATCH, LINE_SCHEMA, manifest_stream, run_to_end


def file_report(arrived: DataFrame, lines: DataFrame) -> DataFrame:
    """One row per arrived manifest record."""
    counts = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("delivered_rows"), F.count_if(F.col("transaction_id").isNull()).alias("null_id_lines")
    )
    j = header_checks(arrived).join(counts, "file_id", "left")
    delivered = F.coalesce(F.col("delivered_rows"), F.lit(0)).cast("long")
    control = (
        F.when(F.col("declared_rows").isNull(), "unknown")
        .when(delivered == F.col("declared_rows"), "match")
        .otherwise("mismatch")
    )
    return j.select(
        "file_id",
        F.col("status").alias("header_status"),
        delivered.alias("delivered_rows"),
        "declared_rows",
        control.alias("control_status"),
        F.coalesce(F.col("null_id_lines"), F.lit(0)).cast("long").alias("null_id_lines"),
        F.datediff(C.utc_date("delivered_at"), F.col("business_date")).alias("delivery_lag_days"),
    )


def stream_file_monitor(
    spark: SparkSession, manifest_dir: str, lines_dir: str, manifest_schema, out_root: str, checkpoint_dir: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Report each delivery as its manifest record arrives, together with others that wait.

    Only the ``file_id`` folders of the batch's files are listed and read, so
    a batch costs the same however many files have landed.  Each batch writes its report
    rows and its alerts to ``batch=<id>`` partitions, which a replay
    overwrites."""

    def commit(batch: DataFrame, batch_id: int) -> None:
        ids = [r[0] for r in batch.select("file_id").collect()]
        if not ids:
            return
        # One pattern for all folders: the file system is asked once, and a delivery without lines has none.
        landed = f"{lines_dir}/{{{','.join(f'file_id={i}/*.parquet' for i in ids)}}}"
        fs, found = tables.hadoop_path(spark, landed)
        if fs.globStatus(found):
            lines = spark.read.schema(LINE_SCHEMA).option("basePath", lines_dir).parquet(landed)
        else:
            lines = spark.createDataFrame([], LINE_SCHEMA)
        report = file_report(batch, lines).cache()
        report.write.mode("overwrite").parquet(f"{out_root}/report/batch={batch_id}")
        alerts = report.where((F.col("header_status") == "rejected") | (F.col("control_status") == "mismatch"))
        alerts.write.mode("overwrite").parquet(f"{out_root}/alerts/batch={batch_id}")
        report.unpersist()

    run_to_end(manifest_stream(spark, manifest_dir, manifest_schema, files_per_batch).writeStream.foreachBatch(commit), checkpoint_dir)
    return tables.read_table(spark, f"{out_root}/report").drop("batch")


def alerts(spark: SparkSession, out_root: str) -> DataFrame:
    """The alert rows written by :func:`stream_file_monitor`."""
    return tables.read_table(spark, f"{out_root}/alerts").drop("batch")

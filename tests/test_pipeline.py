"""The daily run: stages in order, reruns, and stopping at a failure."""

import pytest
from pyspark.sql import functions as F

from strata.plans import pipeline
from strata.sources import tables

from .conftest import data_dir

D = data_dir("sf0.001")


def test_daily_run_builds_every_table_and_reruns(spark):
    feed, files = tables.input_table(spark, D, "txn_feed"), tables.input_table(spark, D, "feed_files")
    root = tables.work_dir(spark, "daily-test")
    first = pipeline.run_daily(spark, feed, files, root)
    assert set(first) == {"bronze", "silver", "history", "dim_customer", "dim_product", "dim_date", "fact_sales"}
    assert first["fact_sales"].count() == first["silver"].count()
    keyed = lambda df: sorted(tuple(r) for r in df.where("transaction_id IS NOT NULL").collect())
    bronze1, history1 = keyed(first["bronze"]), keyed(first["history"])
    again = pipeline.run_daily(spark, feed, files, root)
    assert keyed(again["bronze"]) == bronze1
    assert keyed(again["history"]) == history1
    summary = {r["table_name"]: r["rows"] for r in pipeline.run_summary(again).collect()}
    assert summary["fact_sales"] == again["silver"].count()


def test_daily_run_stops_at_first_failure(spark):
    feed, files = tables.input_table(spark, D, "txn_feed"), tables.input_table(spark, D, "feed_files")
    root = tables.work_dir(spark, "daily-fail")
    # Incremental lines whose quantity column is missing make the merge fail.
    broken = feed.where(F.col("file_id") != F.lit(-1)).drop("quantity")
    initial_only = feed.join(files.where("batch_kind = 'initial'").select("file_id"), "file_id", "left_semi")
    with pytest.raises(Exception):
        from strata.plans import bronze
        bronze.initial_load(spark, initial_only, files, f"{root}/bronze")
        pipeline.run_daily(spark, broken, files, root)
    assert tables.table_exists(spark, f"{root}/bronze")
    assert tables.read_table(spark, f"{root}/bronze").count() > 0
    assert not tables.table_exists(spark, f"{root}/silver")

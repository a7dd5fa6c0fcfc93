"""Laws the jobs must keep, and the approximate jobs against exact counts."""

import datetime as dt

from pyspark.sql import functions as F
from strata.plans import bronze, feed_audit, gold, sales_reports, silver
from strata.sources import tables

from .conftest import data_dir

SF = data_dir("sf0.01")


def test_merge_summary_law(spark):
    r = bronze.bronze_merge_summary(spark, SF).first()
    assert r["inserted"] + r["updated"] + r["unchanged"] + r["null_key_appended"] == r["batch_rows"]
    merged = bronze.bronze_incremental_merge(spark, SF)
    stored = tables.input_table(spark, SF, "bronze_txn").count()
    assert merged.count() == stored + r["inserted"] + r["null_key_appended"]


def test_initial_load_runs_once(spark):
    root = tables.work_dir(spark, "initial-twice")
    feed, files = tables.input_table(spark, SF, "txn_feed"), tables.input_table(spark, SF, "feed_files")
    first = bronze.initial_load(spark, feed, files, f"{root}/bronze").count()
    again = bronze.initial_load(spark, feed.limit(0), files, f"{root}/bronze").count()
    assert first == again > 0


def test_date_format_mix_adds_up(spark):
    mix = feed_audit.date_format_mix(spark, SF)
    lines = tables.input_table(spark, SF, "txn_feed").groupBy("file_id").count()
    bad = mix.join(lines, "file_id").where(
        F.col("day_first") + F.col("month_first") + F.col("unparsed") + F.col("missing") != F.col("count")
    )
    assert bad.count() == 0


def test_star_laws(spark):
    r = gold.star_reconciliation(spark, SF).first()
    assert r["fact_rows"] == r["silver_rows"] and r["fact_revenue"] == r["silver_revenue"]


def test_rejects_and_silver_cover_typed_bronze(spark):
    b = tables.input_table(spark, SF, "bronze_txn")
    typed = silver.typed_bronze(b).distinct().count()
    kept = silver.clean_bronze(b).count()
    dropped = silver.typed_bronze(b).where(~silver.passes_filters()).distinct().count()
    assert kept + dropped == typed
    assert silver.rejected_rows(b).where(F.size("reasons") == 0).count() == 0


def _exact_ids(spark):
    feed = tables.input_table(spark, SF, "txn_feed")
    return {r[0]: r[1] for r in feed.groupBy("file_id").agg(F.count_distinct("transaction_id")).collect()}


def test_approx_distinct_ids_within_bound(spark):
    exact = _exact_ids(spark)
    for r in feed_audit.approx_distinct_ids_per_file(spark, SF).collect():
        assert abs(r["approx_ids"] - exact[r["file_id"]]) <= max(2, 0.05 * exact[r["file_id"]])


def test_approx_segments_within_bound(spark):
    s = tables.input_table(spark, SF, "silver_txn").where("date IS NOT NULL")
    exact = {r[0]: r[1] for r in s.groupBy("date").agg(F.count_distinct(F.struct("gender", "age", "age_group"))).collect()}
    for r in sales_reports.approx_distinct_segments_per_day(spark, SF).collect():
        assert abs(r["approx_segments"] - exact[r["date"]]) <= max(2, 0.05 * exact[r["date"]])


def test_frequent_categories_thresholds(spark):
    feed = tables.input_table(spark, SF, "txn_feed")
    n = feed.count()
    exact = {r[0]: r[1] for r in feed.where("product_category IS NOT NULL").groupBy("product_category").count().collect()}
    got = {r["raw_value"]: r["approx_lines"] for r in feed_audit.approx_frequent_raw_categories(spark, SF).collect()}
    assert {v for v, c in exact.items() if c >= 0.01 * n} <= set(got)
    assert all(exact[v] >= 0.005 * n and abs(c - exact[v]) <= 0.001 * n for v, c in got.items())


def test_approx_quantiles_rank_bound(spark):
    s = tables.input_table(spark, SF, "silver_txn").where("product_category IS NOT NULL")
    values = {}
    for r in s.select("product_category", "total_amount").collect():
        values.setdefault(r[0], []).append(r[1])
    for r in sales_reports.approx_revenue_quantiles(spark, SF).collect():
        xs = sorted(values[r["product_category"]])
        n = len(xs)
        for q, v in ((0.5, r["approx_p50"]), (0.9, r["approx_p90"])):
            ranks = [i + 1 for i, x in enumerate(xs) if x == v]
            assert ranks and min(abs(k - q * n) for k in ranks) <= max(1, 0.01 * n)

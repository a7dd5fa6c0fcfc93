"""Refreshing stored tables: keys stay, corrections apply once.  All rows are made up."""

import datetime as dt

from strata.plans import feed_audit, gold
from strata.sources import tables

from .conftest import data_dir

D = dt.date
SALE = "transaction_id long, gender string, age int, age_group string, product_category string, price_category string, date date, quantity int, price_per_unit int, total_amount int"


def test_refresh_keeps_keys_and_members(spark):
    root = tables.work_dir(spark, "refresh-test")
    old = [(1, "MALE", 40, "ADULT", "TOYS", "LOW", D(2024, 3, 2), 1, 30, 30), (2, None, 20, "ADOLESCENT", "TOYS", "LOW", None, 1, 30, 30)]
    new = [(3, "FEMALE", 40, "ADULT", "BEAUTY", "LOW", D(2024, 1, 1), 1, 30, 30), (4, "MALE", 40, "ADULT", "TOYS", "LOW", D(2024, 3, 2), 1, 30, 30),
           (5, None, 20, "ADOLESCENT", None, "LOW", None, 1, 30, 30)]
    gold.build_star(spark, spark.createDataFrame(old, SALE), root)
    silver = spark.createDataFrame(new, SALE)
    for _ in range(2):
        star = gold.refresh_star(spark, silver, root)
        members = {tuple(r)[1:]: r[0] for r in star["dim_customer"].collect()}
        assert members == {(None, 20, "ADOLESCENT"): 1, ("MALE", 40, "ADULT"): 2, ("FEMALE", 40, "ADULT"): 3}
        assert {(r.date_key, r.date, r.quarter) for r in star["dim_date"].collect()} == {(1, None, None), (2, D(2024, 3, 2), 1), (3, D(2024, 1, 1), 1)}
        assert sorted(tuple(r)[:4] for r in star["fact_sales"].collect()) == [(3, 3, 3, 3), (4, 2, 1, 2), (5, None, None, None)]


def test_quarantine_of_a_clean_feed_is_empty(spark):
    root = tables.work_dir(spark, "clean-feed")
    files = tables.input_table(spark, data_dir("sf0.001"), "feed_files").where("batch_kind = 'initial'")
    feed = tables.input_table(spark, data_dir("sf0.001"), "txn_feed")
    clean = feed_audit.quarantine(feed, files).where("size(reasons) = 0").select(feed.columns)
    clean.write.parquet(f"{root}/txn_feed.parquet")
    files.write.parquet(f"{root}/feed_files.parquet")
    got = feed_audit.feed_quarantine(spark, root)
    assert got.isEmpty() and "reasons" in got.columns

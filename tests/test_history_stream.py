"""The folded history updates against one update for each batch."""

import datetime as dt
import random
from strata.sources import tables
from strata.streaming.history_stream import update_in_turn

from .oracle import _norm

SILVER = ("transaction_id long, date date, gender string, age int, age_group string, product_category string, quantity int, "
          "price_per_unit int, total_amount int, ingestion_timestamp timestamp, source_file string, price_category string, "
          "purchase_type string, processing_date date, days_since_purchase int")
HISTORY = SILVER + ", start_date date, end_date date, is_active boolean"


def day(n):
    return dt.date(2024, 1, n)


def row(key, category, run, quantity=1):
    return (key, day(1), "Female", 30, "Adult", category, quantity, 100, 100 * quantity, None, f"{run}.csv", "Low", "Small", day(run), run - 1)


def rows_of(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def test_updates_on_hand_worked_rows(spark):
    history = spark.createDataFrame([
        (*row(1, "Beauty", 2), day(2), None, True),
        (*row(2, "Beauty", 2), day(2), day(9), False),
        (*row(3, "Beauty", 2), day(2), None, True),
        (*row(None, "Beauty", 2), day(2), None, True),
    ], HISTORY)
    changes = spark.createDataFrame([
        (0, *row(1, "Toys", 4)),      # closes and opens
        (1, *row(1, "Toys", 3)),      # older than what is there
        (2, *row(1, None, 5)),        # a change to NULL is none
        (10, *row(1, "Books", 6)),    # after batch 2, not after batch 1
        (0, *row(2, "Toys", 4)),      # closed later than this
        (0, *row(4, "Toys", 4)),      # a new id
        (0, *row(None, "Toys", 4)),
    ], "batch int, " + SILVER)
    got = update_in_turn(history, changes).select("transaction_id", "product_category", "start_date", "end_date", "is_active")
    assert rows_of(got) == sorted([
        (1, "Beauty", day(2), day(4), False), (1, "Toys", day(4), day(6), False), (1, "Books", day(6), None, True),
        (2, "Beauty", day(2), day(9), False), (3, "Beauty", day(2), None, True), (4, "Toys", day(4), None, True),
        (None, "Beauty", day(2), None, True), (None, "Toys", day(4), None, True),
    ], key=repr)

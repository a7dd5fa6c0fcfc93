"""Sales reports on a few made-up rows, with results worked out by hand."""

import datetime as dt

from strata.plans import sales_reports as reports


def sales(spark, rows):
    return spark.createDataFrame(rows, "date date, gender string, product_category string, total_amount int")


def on(month, day, amount):
    return dt.date(2024, month, day), "F", "TOYS", amount


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_growth_is_unknown_after_a_missing_month(spark):
    got = reports.month_growth(sales(spark, [on(1, 5, 100), on(2, 1, 90), on(2, 9, 60), on(4, 2, 300)]))
    assert rows(got) == [(2024, 1, 100, None, None), (2024, 2, 150, 100, 0.5), (2024, 4, 300, None, None)]


def test_days_tied_at_the_cut_all_stay(spark):
    got = reports.top_days(sales(spark, [on(1, 1, 50), on(1, 2, 30), on(1, 3, 30), on(1, 4, 10)]), k=2)
    assert rows(got) == [(1, dt.date(2024, 1, 1), 50, 1), (2, dt.date(2024, 1, 2), 30, 1), (2, dt.date(2024, 1, 3), 30, 1)]


def test_trailing_week_counts_calendar_days(spark):
    got = reports.trailing_week(sales(spark, [on(1, 1, 10), on(1, 7, 20), on(1, 8, 5)]))
    assert [r[:3] for r in rows(got)] == [(dt.date(2024, 1, 1), 10, 10), (dt.date(2024, 1, 7), 20, 30), (dt.date(2024, 1, 8), 5, 25)]


def test_missing_gender_is_not_the_margin(spark):
    day = dt.date(2024, 1, 1)
    got = reports.gender_category_cube(sales(spark, [(day, None, "TOYS", 5), (day, "F", "TOYS", 7)]))
    assert set(rows(got)) == {
        (None, "TOYS", False, False, 1, 5), ("F", "TOYS", False, False, 1, 7),
        (None, None, False, True, 1, 5), ("F", None, False, True, 1, 7),
        (None, "TOYS", True, False, 2, 12), (None, None, True, True, 2, 12),
    }

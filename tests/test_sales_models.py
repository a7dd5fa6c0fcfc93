"""Category repairs, weekly sketches and revenue levels on small rows and against plain versions."""

import datetime as dt
import itertools
import math
import random

from pyspark.sql import functions as F

from strata.plans import category_repair, store_shifts, weekly_sketches

from .conftest import data_dir
from .oracle import sql_rows


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        row, old = [i], row
        for j, y in enumerate(b, 1):
            row.append(min(old[j] + 1, row[-1] + 1, old[j - 1] + (x != y)))
    return row[-1]


def test_categories_are_repaired(spark):
    """Categories made up for the test: TOY and BOY are both standard, one change from JOY."""
    names = ["BEAUTY", "TOYS", "BOYS"] * 70 + ["BEAUTÉ", "JOYS", "", "BEAU", "TOYS ", "É" * 400, None]
    silver = spark.createDataFrame([(x,) for x in names], "product_category string")
    standards = category_repair.standard_categories(silver, 0.1)
    assert sorted(standards) == ["BEAUTY", "BOYS", "TOYS"]
    got = {r[0]: tuple(r)[1:] for r in category_repair.with_repairs(silver, standards).collect()}
    for name in set(names) - {None, *standards}:
        least = min(edits(name, x) for x in standards)
        near = [x for x in standards if edits(name, x) == least]
        assert got[name] == (least, near[0] if len(near) == 1 and 3 * least <= len(name) else None)
    assert got["BEAUTÉ"] == (1, "BEAUTY") and got["JOYS"] == (1, None) and got[None] == got["TOYS"] == (None, None)
    assert {tuple(r)[1:] for r in category_repair.with_repairs(silver, []).collect()} == {(None, None)}


def test_spans_of_weeks_come_near_the_exact_count(spark):
    for folder in ("sf0.01", "odd"):
        want = {x[:2]: x[2:] for x in sql_rows(data_dir(folder), weekly_sketches.SALES_ANY_WEEKS_SQL)[0]}
        got = weekly_sketches.approx_sales_any_weeks(spark, data_dir(folder)).collect()
        assert len(got) == len(want) > 100
        for r in got:
            lines, sales = want[r["from_week"], r["to_week"]]
            assert r["lines"] == lines and abs(r["approx_sales"] - sales) <= max(2, 0.05 * sales)


def test_levels_as_all_splits_would_find_them():
    draw = random.Random(4)
    for _ in range(60):
        n = draw.randrange(6, 13)
        series = [draw.choice([0.1, 0.3]) if i % 4 else draw.random() for i in range(n)] if draw.random() < 0.8 else [0.2] * n
        penalty = math.log(n) * sum((b - a) ** 2 for a, b in zip(series, series[1:])) / (n - 1)
        every = []
        for k in range(n // 3):
            for cuts in itertools.combinations(range(3, n - 2), k):
                edges = [0, *cuts, n]
                if all(b - a >= 3 for a, b in zip(edges, edges[1:])):
                    runs = [series[a:b] for a, b in zip(edges, edges[1:])]
                    cost = sum(sum((x - sum(r) / len(r)) ** 2 for x in r) + penalty for r in runs)
                    every.append((float(f"{cost:.8e}") if cost > 1e-18 else 0.0, len(runs), edges[:-1]))
        assert store_shifts.levels(series) == min(every)[2]


def test_a_store_that_takes_over(spark):
    """Two made-up stores; from the 13th month on the second takes most of the revenue."""
    months = [(2022 + i // 12, i % 12 + 1, i) for i in range(30)]
    sales = [("A", y, m, 80 if i < 12 else 20) for y, m, i in months] + [("B", y, m, 20 if i < 12 else 80) for y, m, i in months]
    table = spark.createDataFrame([*sales, (None, 2022, 1, 999), ("C", 2021, 5, 10)], "store_code string, year int, month int, revenue long")
    got = store_shifts.revenue_shifts(store_shifts.monthly_shares(table)).orderBy("store_code", "first_month")
    day = dt.date
    assert [tuple(r) for r in got.withColumns({x: F.round(x, 9) for x in ("mean_share", "change")}).collect()] == [
        ("A", day(2022, 1, 1), day(2022, 12, 1), 0.8, None), ("A", day(2023, 1, 1), day(2024, 6, 1), 0.2, -0.6),
        ("B", day(2022, 1, 1), day(2022, 12, 1), 0.2, None), ("B", day(2023, 1, 1), day(2024, 6, 1), 0.8, 0.6)]

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.dedupe import ascending_nulls_last, count_copies, keep_first
from strata.operators.headers import accepted_files, header_checks, normalize_columns, normalize_name, select_required
from strata.operators.keys import dense_keys, member_keys

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)


def test_normalize_name():
    assert normalize_name(" Price/Unit  EUR ") == "price_unit__eur"
    assert normalize_name("Transaction ID") == "transaction_id"


def test_normalize_columns_and_select(spark):
    df = spark.createDataFrame([(1, "a", "x")], ["Transaction ID", " Date ", "Store Code"])
    n = normalize_columns(df)
    assert n.columns == ["transaction_id", "date", "store_code"]
    assert select_required(n, ["transaction_id", "date"]).columns == ["transaction_id", "date"]
    with pytest.raises(ValueError):
        select_required(n, ["transaction_id", "gender"])
    with pytest.raises(ValueError):
        normalize_columns(spark.createDataFrame([(1, 2)], ["A B", "a_b"]))


def test_header_checks(spark):
    full = "Transaction ID,Date,Gender,Age,Age Group,Product Category,Quantity,Price per Unit,Total Amount"
    rows = [
        (1, full),
        (2, full + ",Store Code,Store Code"),
        (3, full.replace(",Total Amount", "")),
        (4, "Date," + full.replace(",Date", "")),
        (5, full.replace("Price per Unit", "Price/Unit")),
    ]
    got = {r["file_id"]: r for r in header_checks(spark.createDataFrame(rows, ["file_id", "header_text"])).collect()}
    assert got[1]["status"] == "accepted" and got[1]["extra_columns"] == []
    assert got[2]["duplicate_columns"] == ["store_code"] and got[2]["extra_columns"] == ["store_code"]
    assert got[2]["status"] == "rejected"
    assert got[3]["missing_columns"] == ["total_amount"] and got[3]["status"] == "rejected"
    assert got[4]["status"] == "accepted"
    assert got[5]["missing_columns"] == ["price_per_unit"] and got[5]["extra_columns"] == ["price_unit"]


def test_keep_first_is_independent_of_partitioning(spark):
    rows = [(k % 7 if k % 11 else None, f"v{(k * 37) % 101:03d}", None if k % 5 == 0 else k) for k in range(400)]
    df = spark.createDataFrame(rows, "k long, a string, b long")
    order = ascending_nulls_last(["a", "b"])
    results = set()
    for n in (1, 3, 16):
        out = keep_first(df.repartition(n), ["k"], order)
        results.add(tuple(sorted((tuple(r) for r in out.collect()), key=repr)))
    assert len(results) == 1
    brute = {}
    for k, a, b in rows:
        key = (a, b is None, b if b is not None else 0)
        if k not in brute or key < brute[k][0]:
            brute[k] = (key, (k, a, b))
    assert sorted((v[1] for v in brute.values()), key=repr) == list(next(iter(results)))


def test_count_copies_keeps_nulls_and_empty_apart(spark):
    df = spark.createDataFrame([(1, None), (1, None), (1, ""), (2, "x")], "a int, b string")
    got = sorted((tuple(r) for r in count_copies(df).collect()), key=repr)
    assert got == sorted([(1, None, 2), (1, "", 1), (2, "x", 1)], key=repr)


def test_dense_keys_match_global_row_number(spark):
    rows = [(None if i % 13 == 0 else f"g{i % 9}", i % 17) for i in range(500)]
    df = spark.createDataFrame(rows, "g string, n int").distinct()
    order = [F.col("g").asc_nulls_first(), F.col("n").asc_nulls_first()]
    got = {(r["g"], r["n"]): r["k"] for r in dense_keys(df, order, "k", partitions=6).collect()}
    small = {(r["g"], r["n"]): r["k"] for r in member_keys(df, order, "k").collect()}
    want = {(r["g"], r["n"]): r["k"] for r in df.withColumn("k", F.row_number().over(Window.orderBy(*order))).collect()}
    assert got == want
    assert sorted(got.values()) == list(range(1, len(got) + 1))
    assert small == want


def _target(spark):
    return spark.createDataFrame(
        [(1, "a", "x"), (2, "b", "y"), (None, "n", "old")], "transaction_id long, f string, g string"
    )


SNAP = "transaction_id long, gender string, product_category string, quantity int, price_per_unit int, total_amount int"


def _snap(spark, rows):
    return spark.createDataFrame(rows, SNAP)


def _by_key(rows):
    out = {}
    for r in rows:
        out.setdefault(r["transaction_id"], []).append(r)
    return out


def test_ingest_operators(spark):
    import datetime as dt

    from strata.operators.ingest import add_ingestion_timestamp, cast_integers, days_since, fill_nulls, filter_valid

    df = spark.createDataFrame([("3", "0", None), ("2.5", "4", "x")], "a string, b string, c string")
    typed = fill_nulls(cast_integers(df, ["a", "b"]), {"c": "none"})
    assert [tuple(r) for r in typed.collect()] == [(3, 0, "none"), (2, 4, "x")]
    assert filter_valid(typed, ["a", "b"]).count() == 1
    at = dt.datetime(2024, 7, 1, tzinfo=dt.timezone.utc)
    assert add_ingestion_timestamp(df, at).select("ingestion_timestamp").distinct().count() == 1
    d = spark.createDataFrame([(dt.date(2024, 6, 30),), (dt.date(2024, 7, 3),), (None,)], "d date")
    assert [r[0] for r in d.select(days_since("d", dt.date(2024, 7, 1))).collect()] == [1, -2, None]


def test_redelivery_compares_line_multisets(spark):
    import datetime as dt

    from strata.plans.feed_audit import redeliveries

    t = lambda d: dt.datetime(2024, 1, d, tzinfo=dt.timezone.utc)
    files = spark.createDataFrame(
        [
            (1, "a.csv", t(1)), (2, "a.csv", t(2)),   # same lines, same counts
            (3, "b.csv", t(1)), (4, "b.csv", t(3)),   # same lines, a repeat in one copy
            (5, "c.csv", t(1)), (6, "c.csv", t(1)),   # both empty; tie on time
            (7, "d.csv", t(1)), (8, "d.csv", t(2)),   # one copy empty
            (9, "e.csv", t(1)),                       # delivered once
        ],
        "file_id long, file_name string, delivered_at timestamp",
    )
    line = lambda f, i, v: (i, f, v, None, None, None, None, None, None, None, None)
    feed = spark.createDataFrame(
        [line(1, 1, "x"), line(1, None, None), line(2, None, None), line(2, 1, "x"),
         line(3, 1, "x"), line(4, 1, "x"), line(4, 1, "x"), line(7, 1, "x"), line(9, 1, "x")],
        "transaction_id long, file_id long, date string, gender string, age string, age_group string, "
        "product_category string, quantity string, price_per_unit string, total_amount string, store_code string",
    )
    got = {r["file_name"]: (r["deliveries"], r["first_file_id"], r["last_file_id"], r["identical"]) for r in redeliveries(files, feed).collect()}
    assert got == {"a.csv": (2, 1, 2, True), "b.csv": (2, 3, 4, False), "c.csv": (2, 5, 6, True), "d.csv": (2, 7, 8, False)}


def test_header_checks_do_not_normalise_names_for_each_required_column(spark):
    header = "Transaction ID,Date,Gender,Age,Age Group,Product Category,Quantity,Price per Unit,Total Amount"
    files = spark.createDataFrame([(1, header), (2, header + ", date "), (3, header.replace("Age,", ""))], "file_id long, header_text string")
    accepted = accepted_files(files)
    assert [r["file_id"] for r in accepted.collect()] == [1]
    assert "array_contains(transform(" not in accepted._jdf.queryExecution().optimizedPlan().toString()

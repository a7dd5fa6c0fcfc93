"""Reading delivered CSV files with differing headers."""

import os
import tempfile

from strata.plans import bronze
from strata.sources.csv import read_batch, read_csv, read_delivered_files

HEADER = "Transaction ID,Date,Gender,Age,Age Group,Product Category,Quantity,Price per Unit,Total Amount"


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as f:
        f.write(text)
    return path


def test_read_csv_infers_types(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    # Made-up sale lines for the test.
    p = _write(folder, "sales.csv", HEADER + "\n90071,8/19/2022,Male,52,Senior,Toys,3,45,135\n")
    df = read_csv(spark, p)
    assert df.columns[0] == "Transaction ID"
    assert df.first()["Quantity"] == 3
    assert read_batch(spark, os.path.join(folder, "absent.csv"), p).count() == 1


def test_delivered_files_map_by_header(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    # Made-up deliveries: standard order; reordered and padded header with an
    # extra column and empty fields; a header missing a required column.
    a = _write(folder, "a.csv", HEADER + "\n1,05-03-2023,Female,30,Adult,Beauty,2,100,200\n,5/3/2023, male ,41.0,adult,Toys,1,99.9,\n")
    b = _write(
        folder,
        "b.csv",
        " Date ,Transaction ID,Gender,Age,Age Group,Product Category,Quantity,Price Per Unit,Total Amount,Store Code\n"
        '5/3/2023,7,"",30,Adult,Beauty,2,100,200,ST0001\n',
    )
    c = _write(folder, "c.csv", "Transaction ID,Date\n9,5/3/2023\n")
    deliveries = spark.createDataFrame(
        [(1, a, HEADER), (2, b, " Date ,Transaction ID,Gender,Age,Age Group,Product Category,Quantity,Price Per Unit,Total Amount,Store Code"),
         (3, c, "Transaction ID,Date")],
        "file_id long, path string, header_text string",
    )
    rows = sorted((tuple(r) for r in read_delivered_files(spark, deliveries).collect()), key=repr)
    assert rows == sorted([
        (1, 1, "05-03-2023", "Female", "30", "Adult", "Beauty", "2", "100", "200", None),
        (None, 1, "5/3/2023", " male ", "41.0", "adult", "Toys", "1", "99.9", None, None),
        (7, 2, "5/3/2023", "", "30", "Adult", "Beauty", "2", "100", "200", "ST0001"),
    ], key=repr)


def test_csv_lines_load_into_bronze(spark):
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    a = _write(folder, "a.csv", HEADER + "\n1,05-03-2023,Female,30,Adult,Beauty,2,100,200\n1,05-03-2023,Female,30,Adult,Beauty,3,100,300\n")
    import datetime as dt
    files = spark.createDataFrame(
        [(1, "a.csv", "initial", dt.date(2023, 12, 31), dt.datetime(2024, 1, 1, 1, tzinfo=dt.timezone.utc), HEADER, 2)],
        "file_id long, file_name string, batch_kind string, business_date date, delivered_at timestamp, header_text string, declared_rows int",
    )
    lines = read_delivered_files(spark, spark.createDataFrame([(1, a, HEADER)], "file_id long, path string, header_text string"))
    out = bronze.initial_load(spark, lines, files, os.path.join(folder, "bronze"))
    assert [(r["transaction_id"], r["quantity"], r["source_file"]) for r in out.collect()] == [(1, "2", "a.csv")]


def test_files_of_all_headers_are_read_in_one_scan(spark):
    """Made-up deliveries, each with a header of its own; one has a short line, one a long one."""
    folder = tempfile.mkdtemp(prefix="strata-csv-")
    names = HEADER.split(",")
    deliveries, expected = [], []
    for i in range(9):
        header = ",".join(names[i:] + names[:i] + [f"Extra {x}" for x in range(i % 3)])
        value = {n: f"{i}{at}" for at, n in enumerate(names)}
        lines = [",".join(value.get(n, "x") for n in header.split(","))]
        if i == 0:
            lines += ["5,6", lines[0] + ",more"]
            expected += [(5, 0, "6", *[None] * 8), (int(value[names[0]]), 0, *[value[n] for n in names[1:]], None)]
        path = _write(folder, f"{i}.csv", "\n".join([header, *lines]) + "\n")
        deliveries.append((i, [path, f"file:{path}", f"file://{path}", path.replace("/tmp", "/tmp/.", 1)][i % 4], header))
        expected.append((int(value[names[0]]), i, *[value[n] for n in names[1:]], None))
    out = read_delivered_files(spark, spark.createDataFrame(deliveries, "file_id long, path string, header_text string"))
    assert sorted(map(tuple, out.collect()), key=repr) == sorted(expected, key=repr)
    assert out._jdf.queryExecution().optimizedPlan().toString().count("Relation [") == 1

"""Tables stored in parts: updates rewrite what they change, and nothing else."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.plans.ranged_bronze import id_range, merge_ranges
from strata.plans.summary_refresh import month, refresh_summary
from strata.sources.parts import current_parts, read_parts, write_parts


@pytest.fixture
def path():
    return os.path.join(tempfile.mkdtemp(prefix="strata-test-"), "t")


def rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_a_merge_rewrites_only_the_ranges_it_touches(spark, path):
    ids = lambda *x: spark.createDataFrame(x, "transaction_id long, v string")
    write_parts(ids(*((i, "old") for i in range(50)), (None, "old"), (None, "old")), path, id_range(10))
    before, early = dict(current_parts(spark, path)), read_parts(spark, path)
    assert merge_ranges(ids((12, "new"), (19, None), (71, "new"), (None, "new")), path, 10) == [1, 7]
    after = dict(x for x in current_parts(spark, path) if x[0].isdigit())
    assert {k for k, folder in after.items() if before.get(k) != folder} == {"1", "7"}
    changed = {12: "new", 19: None, 71: "new"}
    want = [(i, changed.get(i, "old")) for i in [*range(50), 71]] + [(None, "old"), (None, "old"), (None, "new")]
    assert rows(read_parts(spark, path)) == sorted(want, key=repr)
    assert early.count() == 52 and early.where("v = 'new'").isEmpty()


def test_a_write_counts_once_it_is_whole(spark, path):
    frame = spark.range(20).withColumn("v", F.lit(1))
    write_parts(frame, path, F.col("id") % 2)
    write_parts(frame.withColumn("v", F.lit(2)), path, F.col("id") % 2)
    os.remove(f"{path}/write=000000002/_SUCCESS")
    assert rows(read_parts(spark, path)) == [(i, 1) for i in sorted(range(20), key=lambda i: repr((i, 1)))]
    write_parts(frame.where("id % 2 = 0").withColumn("v", F.lit(3)), path, F.col("id") % 2)
    assert {(r["id"] % 2, r["v"]) for r in read_parts(spark, path).collect()} == {(0, 3), (1, 1)}


def test_a_summary_is_refreshed_by_month(spark, path):
    """One sale moves from January to March, whose figures were 0 before; February stays."""
    days = lambda *x: spark.createDataFrame(x, "date date, transactions long, units long, revenue long, bulk_transactions long")
    jan, feb, mar = (dt.date(2024, m, 5) for m in (1, 2, 3))
    write_parts(days((jan, 1, 4, 90, 0), (feb, 2, 2, 50, 1)), path, month())
    before = dict(current_parts(spark, path))
    assert refresh_summary(days((jan, -1, -4, -90, 0), (mar, 1, 4, 95, 0)), path) == ["2024-01", "2024-03"]
    assert dict(current_parts(spark, path))["2024-02"] == before["2024-02"]
    assert rows(read_parts(spark, path)) == [(jan, 0, 0, 0, 0), (feb, 2, 2, 50, 1), (mar, 1, 4, 95, 0)]
    assert refresh_summary(days((jan, 1, 1, 1, 1)).limit(0), path) == []

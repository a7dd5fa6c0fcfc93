import os
import tempfile

import pytest
from pyspark.sql import functions as F

from strata.sources import tables


@pytest.fixture
def root():
    return tempfile.mkdtemp(prefix="strata-test-")


def test_write_if_absent_and_replace_in_place(spark, root):
    path = os.path.join(root, "t")
    df = spark.createDataFrame([(1, "a")], "id long, v string")
    assert tables.write_if_absent(df, path)
    assert not tables.write_if_absent(spark.createDataFrame([(2, "b")], "id long, v string"), path)
    assert [tuple(r) for r in tables.read_table(spark, path).collect()] == [(1, "a")]
    # A plan that reads the table it replaces.
    stored = tables.read_table(spark, path)
    tables.replace_table(stored.withColumn("id", F.col("id") + 10), path)
    assert [tuple(r) for r in tables.read_table(spark, path).collect()] == [(11, "a")]


def test_empty_directory_is_not_a_table(spark, root):
    os.makedirs(os.path.join(root, "empty"))
    assert not tables.table_exists(spark, os.path.join(root, "empty"))


def test_overwrite_keeps_schema(spark, root):
    path = os.path.join(root, "dim")
    tables.overwrite_table(spark.createDataFrame([(1, "a")], "k long, v string"), path)
    tables.overwrite_table(spark.createDataFrame([(2, "b")], "k long, v string"), path)
    with pytest.raises(ValueError):
        tables.overwrite_table(spark.createDataFrame([(3, "c", 1)], "k long, v string, extra int"), path)
    with pytest.raises(ValueError):
        tables.overwrite_table(spark.createDataFrame([(3, 4)], "k long, v int"), path)
    assert [tuple(r) for r in tables.read_table(spark, path).collect()] == [(2, "b")]


def test_append_allows_new_columns_rejects_new_types(spark, root):
    path = os.path.join(root, "hist")
    tables.append_table(spark.createDataFrame([(1,)], "k long"), path)
    tables.append_table(spark.createDataFrame([(2, "x")], "k long, extra string"), path)
    rows = sorted(tuple(r) for r in tables.read_table(spark, path).collect())
    assert rows == [(1, None), (2, "x")]
    with pytest.raises(ValueError):
        tables.append_table(spark.createDataFrame([("3",)], "k string"), path)


def test_sql_over_tables(spark):
    df = spark.createDataFrame([(1,), (2,)], "x int")
    out = tables.sql_over_tables(spark, {"t": df}, "WITH s AS (SELECT x * 2 AS y FROM t) SELECT sum(y) FROM s")
    assert out.first()[0] == 6


def test_failed_replacement_leaves_the_old_table(spark, root):
    path = os.path.join(root, "t")
    tables.replace_table(spark.createDataFrame([(1, "a")], "id long, v string"), path)
    broken = tables.read_table(spark, path).withColumn("id", F.raise_error(F.lit("made up")).cast("long"))
    with pytest.raises(Exception, match="made up"):
        tables.replace_table(broken, path)
    assert [tuple(r) for r in tables.read_table(spark, path).collect()] == [(1, "a")]


class Meanwhile:
    """Stands for a DataFrame whose write takes long: ``act`` is done while it runs."""

    def __init__(self, df, act):
        self.sparkSession, self.df, self.act = df.sparkSession, df, act

    @property
    def write(self):
        self.act()
        return self.df.write


def test_a_reader_sees_the_old_or_the_new_table(spark, root):
    path, seen = os.path.join(root, "t"), []
    rows = lambda: [tuple(r) for r in tables.read_table(spark, path).collect()]
    spark.createDataFrame([(1, "a")], "id long, v string").write.parquet(path)
    early = tables.read_table(spark, path)
    tables.replace_table(Meanwhile(spark.createDataFrame([(2, "b")], "id long, v string"), lambda: seen.extend(rows())), path)
    assert seen == [(1, "a")] and rows() == [(2, "b")]
    assert [tuple(r) for r in early.collect()] == [(1, "a")]


def test_a_stopped_replacement_is_not_seen(spark, root):
    path = os.path.join(root, "t")
    tables.replace_table(spark.createDataFrame([(1, "a")], "id long, v string"), path)
    half = os.path.join(path, tables.VERSIONS, "000000002-half")
    spark.createDataFrame([(2, "b")], "id long, v string").write.parquet(half)
    os.remove(os.path.join(half, "_SUCCESS"))
    assert [tuple(r) for r in tables.read_table(spark, path).collect()] == [(1, "a")]


def test_a_write_that_another_overtook_is_not_lost_silently(spark, root):
    path, frame = os.path.join(root, "t"), lambda x: spark.createDataFrame([(x,)], "id long")
    tables.replace_table(frame(1), path)
    with pytest.raises(tables.TableChanged):
        tables.replace_table(Meanwhile(frame(2), lambda: tables.replace_table(frame(3), path)), path)
    assert [tuple(r) for r in tables.read_table(spark, path).collect()] == [(3,)]


def test_old_versions_go_but_the_last(spark, root):
    path = os.path.join(root, "t")
    for i in range(5):
        tables.replace_table(spark.createDataFrame([(i,)], "id long"), path)
    assert len(tables.versions(spark, path)) == 2
    assert [tuple(r) for r in spark.read.parquet(tables.table_path(spark, path)).collect()] == [(4,)]


def test_rows_of_a_large_table_are_spread(spark, tmp_path):
    rows = spark.range(1000).selectExpr("id % 10 as file_id", "nullif(id, 5) as transaction_id").coalesce(1)
    rows.write.parquet(f"{tmp_path}/lines.parquet")
    key = ["file_id", "transaction_id"]
    spread = tables.spread_table(spark, str(tmp_path), "lines", key, task_rows=100)
    sizes = [r["count"] for r in spread.groupBy(F.spark_partition_id()).count().collect()]
    assert len(sizes) == 10 and max(sizes) < 200
    assert sorted(map(tuple, spread.collect()), key=repr) == sorted(map(tuple, rows.collect()), key=repr)
    assert tables.spread_table(spark, str(tmp_path), "lines", key).rdd.getNumPartitions() == 1

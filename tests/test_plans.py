"""Physical plans: no Python UDFs, no cartesian products, pushed filters."""

from pyspark.sql import functions as F

from strata import retail
from strata.plans import feed_audit, silver

from .conftest import data_dir

SF = data_dir("sf0.001")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedupe_prereduces_before_shuffle(spark):
    plan = feed_audit.feed_dedupe_by_key(spark, SF)._jdf.queryExecution().sparkPlan().toString()
    assert "WindowGroupLimit" in plan


def _exchanges(df):
    return _plan(df).count("Exchange hashpartitioning")


def test_silver_types_a_large_bronze_in_many_tasks(spark, tmp_path, monkeypatch):
    """Made-up sales in one file, as if it were a large one."""
    fields = {"transaction_id": F.col("id"), "date": F.lit("05-03-2023"), "ingestion_timestamp": F.lit("2024-01-01").cast("timestamp")}
    rows = spark.range(200).select(*[fields.get(c, F.lit("1")).alias(c) for c in retail.BRONZE_COLUMNS])
    rows.coalesce(1).write.parquet(f"{tmp_path}/bronze")
    tasks, clean = [], silver.clean_bronze
    monkeypatch.setattr(silver, "TYPED_ROWS", 20, raising=False)
    monkeypatch.setattr(silver, "clean_bronze", lambda bronze, as_of: tasks.append(bronze.rdd.getNumPartitions()) or clean(bronze, as_of))
    assert silver.build_silver(spark, f"{tmp_path}/bronze", f"{tmp_path}/silver").count() == 200
    assert tasks == [10]

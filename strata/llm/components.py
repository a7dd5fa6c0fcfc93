"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import work_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of each node with an edge to
    another; ``edges`` has the integer columns a and b.

    Each round links the neighbours of a node to the smallest of them, first
    the larger neighbours, then the smaller ones, until all edges of a
    component lead to its smallest node.
    """
    spark, folder = edges.sparkSession, work_dir(edges.sparkSession, "components")
    links = edges.select(F.greatest("a", "b").alias("id"), F.least("a", "b").alias("low")).where("id != low").distinct()
    before, turn = None, 0
    while True:
        links.write.parquet(f"{folder}/{turn}")
        links = spark.read.parquet(f"{folder}/{turn}")
        now = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("id", "low").cast("decimal(20,0)"))).first()
        if now == before or not now[0]:
            return links.withColumnRenamed("low", "component")
        before, turn = now, turn + 1
        both = links.union(links.select("low", "id"))
        least = both.groupBy("id").agg(F.least(F.min("low"), F.col("id")).alias("least"))
        large = both.join(least, "id").where("low > id").select(F.col("low").alias("id"), F.col("least").alias("low")).distinct()
        smallest = large.groupBy("id").agg(F.min("low").alias("least"))
        links = large.join(smallest, "id").select(F.col("low").alias("id"), F.col("least").alias("low")).union(smallest).where("id != low").distinct()

"""Tables stored in parts, of which an update rewrites only those it changes.

Every write makes a folder ``<path>/write=<number>/part=<value>`` for each part it
holds, and counts once Spark has put its ``_SUCCESS`` marker there.  Of each part
the newest folder is current.  So a write is seen as a whole or not at all, and a
running query keeps the folders it began with.  Rows whose part is NULL only ever
pile up: each write adds some.

One writer at a time.  Folders that were replaced stay until someone removes them.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .tables import hadoop_path

NULL_PART = "__HIVE_DEFAULT_PARTITION__"


def current_parts(spark: SparkSession, path: str) -> list[tuple[str, str]]:
    """(part, folder) of all current rows; the NULL part has a folder for each write."""
    fs, root = hadoop_path(spark, path.rstrip("/"))
    complete = sorted(x.getPath().getParent().toString() for x in fs.globStatus(root.suffix("/write=*/_SUCCESS")) or [])
    newest, piled = {}, []
    for write in complete:
        for found in fs.globStatus(hadoop_path(spark, f"{write}/part=*")[1]):
            folder = found.getPath().toString()
            part = folder.rpartition("part=")[2]
            if part == NULL_PART:
                piled.append((part, folder))
            else:
                newest[part] = folder
    return [*sorted(newest.items()), *piled]


def write_parts(rows: DataFrame, path: str, part: Column) -> None:
    """Replace the parts that ``rows`` has rows of; ``part`` tells a row's part.

    Rows are dealt out by part, so that each part is one file; rows without a part,
    which can be many, are spread by their content.
    """
    fs, root = hadoop_path(rows.sparkSession, path.rstrip("/"))
    number = len(fs.globStatus(root.suffix("/write=*")) or []) + 1
    spread = F.when(F.col("part").isNull(), F.xxhash64(*rows.columns))
    rows.withColumn("part", part).repartition("part", spread).write.partitionBy("part").parquet(f"{path.rstrip('/')}/write={number:09d}")


def read_parts(spark: SparkSession, path: str, only: Iterable | None = None) -> DataFrame:
    """All current rows, or those of the parts ``only`` lists (without NULL)."""
    wanted = None if only is None else {str(x) for x in only}
    parts = current_parts(spark, path)
    schema = spark.read.parquet(parts[0][1]).schema
    chosen = [folder for part, folder in parts if wanted is None or part in wanted]
    return spark.read.schema(schema).parquet(*chosen) if chosen else spark.createDataFrame([], schema)

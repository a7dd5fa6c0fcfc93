"""Bronze stored in ranges of transaction ids, so that a merge rewrites only
the ranges in which the new lines fall.

Ids grow with time.  New files mostly hold recent sales, so most of a large
table stays as it is, where a plain upsert writes all of it again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import retail
from ..operators.merge import upsert
from ..sources import tables
from ..sources.parts import read_parts, write_parts
from . import bronze

#: Ids in a range.  Bronze holds an id once, so this bounds the rows of a part.
RANGE_IDS = 1_000_000


def id_range(ids: int = RANGE_IDS) -> Column:
    """The range a row is in; NULL for rows without an id."""
    return F.floor(F.col(retail.KEY) / ids).cast("long")


def merge_ranges(batch: DataFrame, path: str, ids: int = RANGE_IDS) -> list[int]:
    """Upsert ``batch``, one row for each id, into the ranged table at ``path``.

    Returns the ranges that were rewritten.  Rows without an id are appended.
    """
    batch = tables.stored(batch, "merge-batch")
    touched = [r[0] for r in batch.select(id_range(ids)).distinct().collect()]
    touched = sorted(x for x in touched if x is not None)
    merged = upsert(read_parts(batch.sparkSession, path, touched), batch, retail.KEY, check_unique=False)
    write_parts(merged, path, id_range(ids))
    return touched


def bronze_ranged_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze after the incremental merge, stored in id ranges."""
    path = f"{tables.work_dir(spark, 'bronze_ranged_merge')}/bronze"
    write_parts(tables.input_table(spark, data_dir, "bronze_txn"), path, id_range())
    batch = bronze.incremental_batch(bronze.feed_lines(spark, data_dir), tables.input_table(spark, data_dir, "feed_files"))
    merge_ranges(batch, path)
    return read_parts(spark, path)


BRONZE_RANGED_MERGE_SQL = bronze.BRONZE_INCREMENTAL_MERGE_SQL

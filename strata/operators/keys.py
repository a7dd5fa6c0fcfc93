"""Dense surrogate keys 1..N in one global order, without a single-task sort."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..sources.tables import cut_lineage


def member_keys(df: DataFrame, order_by: Sequence[Column], key: str) -> DataFrame:
    """Number the members of a dimension 1..N in the order ``order_by``.

    One task numbers them all, so this is for distinct attribute values, which
    do not grow with the facts; use :func:`dense_keys` for ids.
    """
    return df.withColumn(key, F.row_number().over(Window.orderBy(*order_by)).cast("long"))


def dense_keys(df: DataFrame, order_by: Sequence[Column], key: str, partitions: int | None = None) -> DataFrame:
    """Number the rows of ``df`` 1..N in the order ``order_by``.

    ``order_by`` must be a total order over the rows (distinct rows ordered
    by all their columns), so the numbering is deterministic.

    Two passes instead of ``row_number()`` over one global window, which
    would pull every row into one task:

    1. range-partition on the order, sort each partition and record each
       row's partition and position in it; the result is checkpointed so
       the sampled range bounds cannot change on recomputation;
    2. count rows per partition, turn the counts into running offsets (a
       table with one row per partition, so broadcasting it is bounded),
       and add offset + position + 1.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    part = F.spark_partition_id()
    ranged = (
        df.repartitionByRange(n, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_part", part)
        .withColumn("_pos", F.monotonically_increasing_id() - F.shiftleft(part.cast("long"), 33))
    )
    ranged = cut_lineage(ranged)
    offsets = (
        ranged.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn(
            "_offset",
            F.coalesce(
                F.sum("_rows").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                F.lit(0),
            ),
        )
        .select("_part", "_offset")
    )
    return (
        ranged.join(F.broadcast(offsets), "_part")
        .withColumn(key, (F.col("_offset") + F.col("_pos") + 1).cast("long"))
        .drop("_part", "_pos", "_offset")
    )


def surrogate_key(df: DataFrame, order_by: Sequence[Column], name: str) -> DataFrame:
    """Dense keys 1..N named ``name`` in the order ``order_by`` (see
    :func:`member_keys`)."""
    return member_keys(df, order_by, name)


def distinct_members(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Distinct attribute tuples of a dimension; NULL counts as a value."""
    return df.select(*columns).distinct()

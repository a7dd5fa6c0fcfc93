"""Deduplication: one survivor per key, exact-row dedupe, copy counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Sort order on ``columns`` in turn, by code point for text, NULL last."""
    return [F.col(c).asc_nulls_last() for c in columns]


def keep_first(df: DataFrame, partition_by: Sequence[str | Column], order_by: Sequence[Column]) -> DataFrame:
    """One row per ``partition_by`` group: the first in ``order_by``.

    NULL keys form one group.  The ``row_number() = 1`` form lets Spark run a
    partial top-1 per group before the shuffle, so a hot key (even the NULL
    key holding a large share of rows) sends at most one row per input
    partition across the network.  The order must be total for the result
    to be deterministic.
    """
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def dedupe_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """One row per key; by default the survivor is the row whose other
    columns sort first, ascending with NULL last."""
    if order_by is None:
        order_by = ascending_nulls_last([c for c in df.columns if c not in keys])
    return keep_first(df, list(keys), order_by)


def dedupe_rows(df: DataFrame) -> DataFrame:
    """Rows equal in every column kept once (partial + final aggregate)."""
    return df.distinct()


def count_copies(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows with the number of times each occurs; NULL equals NULL."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def repeated_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Non-NULL keys that occur more than once."""
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return df.where(cond).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def require_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "source") -> None:
    """Raise if a non-NULL key occurs twice (NULL keys are exempt)."""
    dupes = repeated_keys(df, keys).limit(5).collect()
    if dupes:
        sample = [tuple(r[k] for k in keys) for r in dupes]
        raise ValueError(f"{what} holds repeated keys {list(keys)}, e.g. {sample}")

"""Join helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a lookup side may have to be broadcast.
BROADCAST_MAX_ROWS = 2_000_000
# Largest number of keys (8-byte ids) an upsert broadcasts to its target.
BROADCAST_KEYS_MAX_ROWS = 4_000_000


def checked_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only after counting it.

    Above ``max_rows`` the side is returned unmarked and Spark plans a
    shuffle join (with adaptive skew handling) instead.
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_key(
    fact: DataFrame, dim: DataFrame, on: Sequence[str], key: str, max_rows: int = BROADCAST_MAX_ROWS
) -> DataFrame:
    """Left equi-join that fetches ``key`` from ``dim``.

    Matching is SQL equality, so a NULL attribute finds no key even when the
    dimension holds a NULL member.  Dimensions have few distinct members, so
    a shuffle join on their attributes would put most rows in a handful of
    tasks; the dimension is broadcast once its size is checked.
    """
    side = checked_broadcast(dim.select(*on, key), max_rows)
    cond = [fact[c] == side[c] for c in on]
    joined = fact.join(side, cond, "left")
    return joined.select(*[fact[c] for c in fact.columns], side[key])

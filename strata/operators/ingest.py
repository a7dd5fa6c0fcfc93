"""Row-level steps of loading and cleaning, as DataFrame -> DataFrame
operators with the columns and values as parameters."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import retail
from ..functions import cleaning as C


def add_ingestion_timestamp(df: DataFrame, at: dt.datetime | None = None, name: str = "ingestion_timestamp") -> DataFrame:
    """Stamp every row with the load time, fixed once per run when given."""
    return df.withColumn(name, C.run_timestamp(at))


def add_source_file(df: DataFrame, name: str = "source_file") -> DataFrame:
    """Record the file each row was read from.

    Apply it directly on the scan, before any shuffle, where the file
    metadata column is still bound to the rows."""
    return df.withColumn(name, F.col("_metadata.file_path"))


def fill_nulls(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Replace NULL in each named column with its default."""
    return df.fillna(dict(defaults))


def positive(columns: Sequence[str] = retail.POSITIVE_COLUMNS) -> Column:
    """All ``columns`` above zero; NULL fails."""
    cond = None
    for c in columns:
        p = F.coalesce(F.col(c) > 0, F.lit(False))
        cond = p if cond is None else cond & p
    return cond


def filter_valid(df: DataFrame, columns: Sequence[str] = retail.POSITIVE_COLUMNS) -> DataFrame:
    """Keep rows whose ``columns`` are all above zero; rejects are dropped."""
    return df.where(positive(columns))


def cast_integers(df: DataFrame, columns: Sequence[str] = retail.INT_COLUMNS) -> DataFrame:
    """Decimal text to int, truncated toward zero; other text gives NULL."""
    return df.withColumns({c: C.parse_int(c) for c in columns})


def standardize_columns(df: DataFrame, columns: Sequence[str] = retail.TEXT_COLUMNS) -> DataFrame:
    """Strip spaces at both ends and upper-case each text column."""
    return df.withColumns({c: C.standardize_text(c) for c in columns})


def parse_dates(df: DataFrame, column: str = "date") -> DataFrame:
    """Sale date text to a date by the feed's two layouts."""
    return df.withColumn(column, C.parse_sale_date(column))


def days_since(c: str | Column, as_of: dt.date | None = None) -> Column:
    """Run date minus ``c`` in days: negative for a future date, NULL for NULL."""
    return F.datediff(C.run_date(as_of), F.col(c) if isinstance(c, str) else c)

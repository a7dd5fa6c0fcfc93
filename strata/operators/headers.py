"""Header normalisation and validation of delivered CSV files."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .. import retail

_EDGE_SPACE = r"^\s+|\s+$"


def normalize_name(name: str) -> str:
    """Strip, lower-case and turn every space and '/' into '_'.

    Runs are not collapsed and other punctuation stays, so
    ``' Price/Unit  EUR '`` becomes ``'price_unit__eur'``.
    """
    return re.sub(r"[ /]", "_", name.strip().lower())


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column by :func:`normalize_name`; two names that
    normalise alike are an error."""
    names = [normalize_name(c) for c in df.columns]
    seen = {n for n in names if names.count(n) > 1}
    if seen:
        raise ValueError(f"columns normalise to the same name: {sorted(seen)}")
    return df.toDF(*names)


def select_required(df: DataFrame, columns=retail.REQUIRED_COLUMNS, keep=()) -> DataFrame:
    """Keep the required columns in order (plus ``keep``); a missing one is an error."""
    missing = [c for c in columns if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    return df.select(*columns, *keep)


def normalized_header(header: str | Column) -> Column:
    """Array of normalised column names of a raw header line."""
    h = F.col(header) if isinstance(header, str) else header
    return F.transform(
        F.split(h, ","),
        lambda n: F.regexp_replace(F.lower(F.regexp_replace(n, _EDGE_SPACE, "")), "[ /]", "_"),
    )


def header_checks(files: DataFrame, header_col: str = "header_text", required=retail.REQUIRED_COLUMNS) -> DataFrame:
    """Add ``normalized_columns``, ``missing_columns``, ``duplicate_columns``,
    ``extra_columns`` and ``status`` ('accepted' or 'rejected') to a manifest.

    A file is rejected when a required column is missing or a name occurs
    twice; column order and extra columns never reject it.

    Spark computes the names anew wherever they are used, inside a lambda for
    each element, so the lambdas over them run for repeated names only.
    """
    req = F.array(*[F.lit(c) for c in required])
    names = F.col("normalized_columns")
    none = F.array().cast("array<string>")
    repeated = F.filter(F.array_distinct(names), lambda n: F.size(F.filter(names, lambda m: m == n)) > 1)
    return (
        files.withColumn("normalized_columns", normalized_header(header_col))
        .withColumn("missing_columns", F.coalesce(F.array_except(req, names), none))
        .withColumn(
            "duplicate_columns",
            F.when(F.size(F.array_distinct(names)) == F.size(names), none).otherwise(repeated),
        )
        .withColumn("extra_columns", F.array_distinct(F.filter(names, lambda n: ~F.array_contains(req, n))))
        .withColumn(
            "status",
            F.when(
                (F.size("missing_columns") > 0) | (F.size("duplicate_columns") > 0), F.lit("rejected")
            ).otherwise(F.lit("accepted")),
        )
    )


def accepted_files(files: DataFrame) -> DataFrame:
    """Manifest rows whose header passes :func:`header_checks`."""
    cols = files.columns
    return header_checks(files).where(F.col("status") == "accepted").select(*cols)

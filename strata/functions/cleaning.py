"""Typing rules for raw feed text.

All rules are built-in column expressions, so they stay inside whole-stage
code generation and never throw under ANSI mode: text that does not fit a
rule becomes NULL.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .. import retail

# Day-first dates: exactly two-digit day and month, four-digit year (05-03-2023).
DAY_FIRST_PATTERN = r"^[0-9]{2}-[0-9]{2}-[0-9]{4}$"
DAY_FIRST_FORMAT = "dd-MM-yyyy"
# Month-first dates: one- or two-digit month and day, four-digit year (5/3/2023).
MONTH_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
MONTH_FIRST_FORMAT = "M/d/yyyy"
# A decimal number with optional sign and fraction, white space around it
# allowed; group 1 is the signed integer part.
DECIMAL_PATTERN = r"^\s*([+-]?[0-9]+)(\.[0-9]+)?\s*$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_date(c: str | Column) -> Column:
    """Sale date from raw text.

    Text with a dash must be ``dd-MM-yyyy`` (day first), other text
    ``M/d/yyyy`` (month first).  ISO dates, unpadded day-first text,
    two-digit years, padding, impossible dates (year 0000 included) and
    junk give NULL.
    """
    c = _col(c)
    d = (
        F.when(c.rlike(DAY_FIRST_PATTERN), F.try_to_date(c, DAY_FIRST_FORMAT))
        .when(c.rlike(MONTH_FIRST_PATTERN), F.try_to_date(c, MONTH_FIRST_FORMAT))
    )
    # Year 0000 parses as the proleptic year 0, which no calendar date has.
    return F.when(F.year(d) >= 1, d)


def parse_int(c: str | Column) -> Column:
    """Integer from decimal text, truncated toward zero.

    The integer part is cut from the text itself, so ``99.9`` gives 99 and
    ``-0.5`` gives 0 exactly; other text, NULL or a value outside the int
    range gives NULL.
    """
    c = _col(c)
    return F.regexp_extract(c, DECIMAL_PATTERN, 1).try_cast("int")


def standardize_text(c: str | Column) -> Column:
    """Strip U+0020 spaces at both ends and upper-case; tabs and no-break
    spaces stay, empty text stays empty."""
    return F.upper(F.trim(_col(c)))


def band(c: str | Column, bands, default: str) -> Column:
    """Label of the first ``(lower_bound, label)`` band with ``c >= bound``."""
    c = _col(c)
    expr = None
    for bound, label in bands:
        expr = F.when(c >= bound, label) if expr is None else expr.when(c >= bound, label)
    return expr.otherwise(default)


def price_category(c: str | Column = "price_per_unit") -> Column:
    """HIGH at 500 or more, MEDIUM at 100 or more, else LOW."""
    return band(c, retail.PRICE_BANDS, retail.PRICE_BAND_DEFAULT)


def purchase_type(c: str | Column = "total_amount") -> Column:
    """BULK_PURCHASE for a total of 1000 or more, else REGULAR_PURCHASE."""
    return band(c, ((retail.BULK_THRESHOLD, retail.BULK_LABEL),), retail.REGULAR_LABEL)


def expected_age_group(c: str | Column = "age") -> Column:
    """Age band of the source: ADOLESCENT below 30, ADULT below 50, else SENIOR."""
    c = _col(c)
    expr = None
    for upper, label in retail.AGE_BANDS:
        expr = F.when(c < upper, label) if expr is None else expr.when(c < upper, label)
    return expr.otherwise(retail.AGE_BAND_DEFAULT)


def run_date(as_of: dt.date | None = None) -> Column:
    """The run date as a literal, or today's date when none is given."""
    return F.lit(as_of) if as_of is not None else F.current_date()


def run_timestamp(at: dt.datetime | None = None) -> Column:
    """The load time as a literal, or the current time when none is given."""
    return F.lit(at).cast("timestamp") if at is not None else F.current_timestamp()


def utc_date(c: str | Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_col(c)) / 86_400_000_000).cast("int"))


def calendar_parts(c: str | Column = "date") -> dict[str, Column]:
    """Year, month, day of month and quarter of a date column."""
    c = _col(c)
    return {
        "year": F.year(c),
        "month": F.month(c),
        "day": F.dayofmonth(c),
        "quarter": F.quarter(c),
    }

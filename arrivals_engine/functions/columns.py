"""Column expressions shared by the transforms. All are built-in Spark expressions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# SAS stores dates as a number of days since this day.
SAS_EPOCH = "1960-01-01"

# The 50 US state postal codes and the District of Columbia, in alphabetical order.
US_STATE_CODES = (
    "AK", "AL", "AR", "AZ", "CA", "CO", "CT", "DC", "DE", "FL",
    "GA", "HI", "IA", "ID", "IL", "IN", "KS", "KY", "LA", "MA",
    "MD", "ME", "MI", "MN", "MO", "MS", "MT", "NC", "ND", "NE",
    "NH", "NJ", "NM", "NV", "NY", "OH", "OK", "OR", "PA", "RI",
    "SC", "SD", "TN", "TX", "UT", "VA", "VT", "WA", "WI", "WV",
    "WY",
)

# Lowercase three-letter English month names as they appear in delivery file names.
MONTH_ABBREVIATIONS = (
    "jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec",
)

# Delivery file names carry the month they cover as i94_<mon><yy>_, e.g. i94_apr16_sub.
DELIVERY_MONTH_PATTERN = r"i94_([a-z]{3})([0-9]{2})_"


def col(name: str) -> Column:
    """A column by exact name; also safe for names such as ``count``."""
    return F.col(f"`{name}`")


def sas_date(days: Column) -> Column:
    """Date of a SAS day number (days since 1960-01-01); null stays null."""
    return F.date_add(F.lit(SAS_EPOCH).cast("date"), days.cast("int"))


def text_contains(column: Column, text: str) -> Column:
    """Substring test on the text form of a column; null when the column is null."""
    return column.cast("string").contains(text)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Unrounded double quotient; null instead of an error when the denominator is 0."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def is_female(gender: Column) -> Column:
    """Gender is exactly ``'F'``; case matters and null is not female."""
    return F.coalesce(gender == F.lit("F"), F.lit(False))


def is_male(gender: Column) -> Column:
    return F.coalesce(gender == F.lit("M"), F.lit(False))


def is_us_state(code: Column) -> Column:
    """Code is one of the 50 state postal codes or DC, exact uppercase text."""
    return F.coalesce(code.isin(*US_STATE_CODES), F.lit(False))


def delivery_year(src_file: Column) -> Column:
    """Year a delivery file covers, from its name; null when the name has no month tag."""
    yy = F.regexp_extract(src_file, DELIVERY_MONTH_PATTERN, 2)
    return F.when(yy != "", (F.lit(2000) + yy.cast("int")).cast("int"))


def delivery_month(src_file: Column) -> Column:
    """Month 1..12 a delivery file covers, from its name; null when it has no month tag."""
    name = F.regexp_extract(src_file, DELIVERY_MONTH_PATTERN, 1)
    months = F.create_map(
        *[item for i, m in enumerate(MONTH_ABBREVIATIONS) for item in (F.lit(m), F.lit(i + 1))]
    )
    return months[name].cast("int")


def null_or_nan(column: Column, is_floating: bool) -> Column:
    """Missing value test; for floating-point columns NaN counts as missing too."""
    if is_floating:
        return column.isNull() | F.isnan(column)
    return column.isNull()

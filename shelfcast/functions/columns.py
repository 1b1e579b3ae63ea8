"""Scalar column expressions.

Each function returns a ``Column`` (or adds columns with native expressions),
so everything stays inside whole-stage code generation.  None needs a UDF.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sale days are written as two-digit day, two-digit month and four-digit year
# separated by dots, for example 02.01.2013.
SALE_DATE_PATTERN = r"^[0-9]{2}\.[0-9]{2}\.[0-9]{4}$"
SALE_DATE_FORMAT = "dd.MM.yyyy"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_sale_date(raw: str | Column, fmt: str = SALE_DATE_FORMAT,
                    pattern: str = SALE_DATE_PATTERN) -> Column:
    """The sale day as a DATE, or null when the text is not a real day in ``fmt``.

    The shape is checked first, so blanks or a different layout never reach
    the parser, and the strict parser then rejects impossible days (31.04).
    """
    raw = _col(raw)
    return F.when(raw.rlike(pattern), F.try_to_date(raw, fmt))


def add_calendar(df: DataFrame, block: str = "date_block_num", base_year: int = 2013) -> DataFrame:
    """Add ``year`` (base year plus whole years elapsed) and zero-based ``month``.

    Month 0 is January: the month counter starts in January of the base year.
    """
    b = F.col(block)
    return df.withColumns({
        "year": (F.floor(b / 12) + F.lit(base_year)).cast("int"),
        "month": F.pmod(b, F.lit(12)).cast("int"),
    })


def fill_zero(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Replace nulls with zero in ``cols``, keeping each column's type."""
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType))
                           for c in cols})


def infinite_unit_price(price: str | Column = "item_price", units: str | Column = "item_cnt") -> Column:
    """True where units net to zero but the summed price does not (price / units is infinite)."""
    return (_col(units) == 0) & (_col(price) != 0)


def unit_price(price: str | Column = "item_price", units: str | Column = "item_cnt") -> Column:
    """Summed price per unit; 0 when both are 0.

    Rows with zero units and a non-zero price must already be removed
    (see ``infinite_unit_price``); for them this gives null, never infinity.
    """
    price, units = _col(price), _col(units)
    return (F.when(units == 0, F.when(price == 0, F.lit(0.0)))
            .otherwise(F.try_divide(price.cast("double"), units.cast("double"))))


def trend(value: str | Column, lag_cols: Iterable[str | Column]) -> Column:
    """(value - sum of lags) / (number of lags + 1).

    A flat series of value c therefore scores -c/2 with three lags; this is the
    definition the forecasting features were designed with.
    """
    lag_cols = [_col(c) for c in lag_cols]
    total = _col(value).cast("double")
    for c in lag_cols:
        total = total - c
    return total / F.lit(float(len(lag_cols) + 1))


def in_range(c: str | Column, low: int, high: int) -> Column:
    """Inclusive range test."""
    return _col(c).between(low, high)


def rounded(value: str | Column, digits: int, shift: float = 0.0) -> Column:
    """The double ``value + shift`` rounded to ``digits``; a shift too small to matter for a whole number.

    Rounding a double is slow, and whole numbers, which most monthly figures are, stay as they are.
    """
    v = _col(value)
    return F.when(F.rint(v) == v, v).otherwise(F.round(v + shift if shift else v, digits))

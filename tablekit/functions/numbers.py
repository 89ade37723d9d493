"""Number helpers: exact type limits, rounding and checked arithmetic."""

from __future__ import annotations

import decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fits_decimal(c: ColumnOrName, precision: int, scale: int) -> Column:
    """True when a number is representable as decimal(precision, scale) without rounding.

    NULL is reported as fitting, so a NOT NULL rule decides about it separately.
    """
    x = _col(c)
    limit = F.lit(decimal.Decimal(10 ** (precision - scale)))
    return x.isNull() | ((F.abs(x) < limit) & (x == F.round(x, scale)))


def round_half_up(c: ColumnOrName, scale: int, precision: int) -> Column:
    """Round a decimal to ``scale`` places with halves away from zero, typed decimal(precision, scale)."""
    return F.round(_col(c), scale).cast(DecimalType(precision, scale))


def checked_sqrt(c: ColumnOrName, what: str = "value") -> Column:
    """Square root as double; a negative argument fails the job instead of giving NaN."""
    x = _col(c)
    return F.when(
        x < 0, F.raise_error(F.concat(F.lit(f"square root of a negative {what}: "), x.cast("string")))
    ).otherwise(F.sqrt(x.cast("double")))


def plain_digits_to_decimal(c: ColumnOrName, max_digits: int = 20) -> Column:
    """Read text made of 1 to ``max_digits`` ASCII digits as a whole number; anything else is NULL."""
    x = _col(c)
    return F.when(x.rlike(rf"^[0-9]{{1,{max_digits}}}\z"), x.try_cast(DecimalType(max_digits, 0)))

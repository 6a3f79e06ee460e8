"""Exact arithmetic on quantities and monetary amounts.

All values stay decimal: floating-point sums depend on row order, so identical datasets could
produce different totals on a cluster.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, when

from tillproof.functions.columns import ColumnOrName, as_column
from tillproof.schemas import AMOUNT, TOTAL

# Anchor with \z because $ would accept a trailing newline.
_VALID_QTY_PATTERN = r"\A-?[0-9]{1,9}([.][0-9]{1,4})?\z"

_DECIMAL_PLACES = 4
_UNIT = Decimal("0.0001")
# Larger than any valid amount, but small enough that its unit count can't overflow ``div``.
_MAX_QUOTIENT = 2e14


def numeric_qty(text: ColumnOrName) -> Column:
    """Parse a POS quantity string as a decimal, returning null if it is null or malformed."""
    text = as_column(text)
    return when(text.rlike(_VALID_QTY_PATTERN), text.try_cast(AMOUNT))


def is_bad_qty(text: ColumnOrName) -> Column:
    """Return true for a malformed quantity string. Null does not count as malformed."""
    text = as_column(text)
    return text.isNotNull() & ~text.rlike(_VALID_QTY_PATTERN)


def zero_if_null(value: ColumnOrName) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: ColumnOrName) -> Column:
    """Aggregate to an exact sum, returning 0 if every value is null."""
    return zero_if_null(F.sum(value)).cast(TOTAL)


def net_amount() -> Column:
    """Return a line's sales minus its discount in local currency, treating nulls as 0."""
    return (zero_if_null("orig_sales_amt") - zero_if_null("disc_amt")).cast(TOTAL)


def convert(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Apply an exchange rate, rounding half away from zero to four decimal places."""
    return _apply_rate(amount, rate).cast(AMOUNT)


def try_convert(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    """Like ``convert``, but return null instead of raising if the result overflows ``AMOUNT``."""
    return _apply_rate(amount, rate).try_cast(AMOUNT)


def prorate(amount: ColumnOrName, part: ColumnOrName, whole: ColumnOrName) -> Column:
    """Return ``amount * part / whole``, rounded once to four decimal places, half away from zero.

    Spark would first reduce a quotient of this precision to six decimal places, and double
    rounding can be off by one unit (0.0001). Counting whole units with integer division avoids
    this. ``whole`` must not be 0. The result is null if it overflows ``AMOUNT``.
    """
    product = (as_column(amount) * as_column(part)).cast("decimal(36,8)")
    whole = as_column(whole).cast(TOTAL)
    divisor, rounding_offset = (F.abs(whole) * step for step in (_UNIT, _UNIT / 2))
    magnitude = call_function("div", F.abs(product) + rounding_offset, divisor) * _UNIT
    sign = when((product < 0) == (whole < 0), 1).otherwise(-1)
    is_in_range = F.abs(product.cast("double") / whole.cast("double")) < _MAX_QUOTIENT
    return when(product == 0, 0).when(is_in_range, magnitude * sign).try_cast(AMOUNT)


def _apply_rate(amount: ColumnOrName, rate: ColumnOrName) -> Column:
    return F.round(as_column(amount) * as_column(rate), _DECIMAL_PLACES)

"""Column expressions shared by every job.

All helpers are built-in Spark expressions, so they stay inside whole-stage
code generation; none of them is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Integer ids: an optional minus sign and digits; the value must fit 64 bits.
ID_PATTERN = r"^-?[0-9]+\z"
# Prices: a plain decimal number, optionally with an exponent.
NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?\z"
# Spellings of non-finite numbers that parse but are rejected as prices.
NON_FINITE_PATTERN = r"^[+-]?(NaN|Infinity)\z"
# Event times: yyyy-MM-dd HH:mm:ss, after an optional trailing " UTC" is cut.
EVENT_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
EVENT_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"

MONEY = "decimal(38,2)"
PRICE = "decimal(10,2)"


def blank_to_null(c: Column) -> Column:
    """Trim spaces (U+0020 only) and turn an empty result into NULL."""
    t = F.trim(c)
    return F.when(F.length(t) > 0, t)


def parse_long(s: Column) -> Column:
    """Strict 64-bit integer parse; NULL for anything else."""
    return F.when(s.rlike(ID_PATTERN), s.try_cast("bigint"))


def parse_price(s: Column) -> Column:
    """A price string as DOUBLE: decimal numbers and NaN / Infinity spellings.

    Anything else gives NULL, so callers can tell "absent" from "unparsable"
    by looking at the string as well.
    """
    return F.when(s.rlike(NUMBER_PATTERN) | s.rlike(NON_FINITE_PATTERN),
                  s.try_cast("double"))


def parse_event_time(s: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` with an optional trailing `` UTC``, read as UTC."""
    return F.when(s.rlike(EVENT_TIME_PATTERN.replace(r"\z", r"( UTC)?\z")),
                  F.try_to_timestamp(F.substring(s, 1, 19), F.lit(EVENT_TIME_FORMAT)))


def ratio(a: Column, b: Column, places: int) -> Column:
    """``a / b`` rounded half-up to ``places`` decimals; NULL when ``b`` is 0.

    For non-negative integer counts the rounding is done in integers,
    ``(2 a 10^n + b) div (2 b) / 10^n``, which is exact and reproducible.
    """
    scale = 10 ** places
    a = a.cast("decimal(20,0)")
    b = b.cast("decimal(20,0)")
    num = (F.lit(2 * scale).cast("decimal(20,0)") * a + b).cast("decimal(20,0)")
    den = (F.lit(2).cast("decimal(20,0)") * b).cast("decimal(20,0)")
    quotient = F.floor(num / den)
    return F.when(b != 0, quotient.cast("double") / F.lit(float(scale)))


def ratio_decimal(a: Column, b: Column, places: int) -> Column:
    """Non-negative money ``a / b`` rounded half-up to ``places``, once and exactly; NULL when ``b`` is 0.

    Both sides are taken in whole cents, so the quotient is found among integers.
    """
    scale = 10 ** places
    cents = [(c.cast("decimal(30,2)") * F.lit(100)).cast("decimal(30,0)") for c in (a, b)]
    top = (cents[0] * F.lit(2 * scale) + cents[1]).cast("decimal(38,0)")
    bottom = (cents[1] * F.lit(2)).cast("decimal(38,0)")
    whole = F.when(b != 0, F.try_divide(top - top % F.when(b != 0, bottom), bottom)).cast("decimal(38,0)")
    return (whole / F.lit(scale)).cast(f"decimal(38,{places})")


def money(c: Column) -> Column:
    """A sum of prices as DECIMAL(38,2); 0 instead of NULL."""
    return F.coalesce(c, F.lit(0)).cast(MONEY)


def count_where(cond: Column) -> Column:
    """Number of rows where ``cond`` holds, 0 for none."""
    return F.count_if(cond)


def sum_where(cond: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``cond`` holds, 0 for none."""
    return F.sum(F.when(cond, value).otherwise(F.lit(0)))

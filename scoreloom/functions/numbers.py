"""Overflow-safe integer arithmetic.

Event times come from players' devices and can be any 64-bit value. These functions saturate at
the BIGINT bounds so that a single forged timestamp cannot fail a job.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    expr,
    ifnull,
    isnotnull,
    lit,
    shiftleft,
    shiftright,
    try_add,
    try_subtract,
    when,
)

MIN_LONG = -(2**63)
MAX_LONG = 2**63 - 1

Number = Column | str | int | None


def number(value: Number) -> Column:
    """Convert a column, column name or constant to a Column. Constants become BIGINT literals."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        return col(value)
    return expr("BIGINT(NULL)" if value is None else f"{value}L")


def saturating_add(value: Number, delta: Number) -> Column:
    """Return ``value + delta``, clamped to ``MAX_LONG``. ``delta`` must be non-negative."""
    value = number(value)
    return when(isnotnull(value), ifnull(try_add(value, number(delta)), lit(MAX_LONG)))


def saturating_subtract(value: Number, delta: Number) -> Column:
    """Return ``value - delta``, clamped to ``MIN_LONG``. ``delta`` must be non-negative."""
    value = number(value)
    result = try_subtract(value, number(delta))
    return when(isnotnull(value), ifnull(result, lit(MIN_LONG)))


def difference(left: Number, right: Number) -> Column:
    """Return ``left - right`` for operands of any sign, clamped to the BIGINT range."""
    left, right = number(left), number(right)
    limit = when(left > right, MAX_LONG).when(left < right, MIN_LONG)
    return coalesce(try_subtract(left, right), limit)


def integer_divide(dividend: Number, divisor: Number) -> Column:
    """Divide integers, truncating toward zero; ``/`` would cast to double and lose precision."""
    return call_function("div", number(dividend), number(divisor))


def wrap32(total: Number) -> Column:
    """Wrap a total to emulate signed 32-bit integer overflow."""
    return shiftright(shiftleft(number(total).cast("bigint"), 32), 32).cast("int")


def sum_where(condition: Column, value: Number) -> Column:
    """Sum ``value`` over the rows matching the condition, returning 0 if none match."""
    return F.sum(when(condition, number(value)).otherwise(0))

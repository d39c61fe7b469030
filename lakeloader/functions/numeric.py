"""Typed numeric conversions with the semantics of declared result types.

A function declared to return a 32-bit integer yields null when its value
does not fit (out of range, or a floating-point value); one declared to
return a 32-bit float rounds to float precision and overflows to infinity.
These native forms match what typed Python UDFs return, without leaving
the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

INT_MIN = -(2 ** 31)
INT_MAX = 2 ** 31 - 1

_INTEGER_TEXT = r"^[+-]?\d+$"
_DECIMAL_TEXT = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"

_INTEGRAL = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)


def fit_int(c: Column) -> Column:
    """An integral value as INT, null when outside the 32-bit range."""
    return F.when(c.between(INT_MIN, INT_MAX), c.cast("int"))


def declared_int(c: Column, value_type: T.DataType) -> Column:
    """A value returned where INT is declared.

    Integral values keep their value when it fits; floating-point values
    never fit the declared type, whole numbers included, and give null.
    """
    if isinstance(value_type, _INTEGRAL):
        return fit_int(c)
    return F.lit(None).cast("int")


def square_int(c: Column) -> Column:
    """Square of an integral column as INT; null on null or overflow."""
    return fit_int(F.try_multiply(c.cast("long"), c.cast("long")))


def square_float(c: Column) -> Column:
    """Square as 32-bit FLOAT: NaN stays NaN, overflow becomes +infinity."""
    d = c.cast("double")
    return (d * d).cast("float")


def square_elements_float(c: Column) -> Column:
    """Square every array element as FLOAT, keeping nulls and order."""
    return F.transform(c, square_float)


def square_of_float_as_int(c: Column) -> Column:
    """Square of a floating-point column where INT is declared: always null."""
    return declared_int(c.cast("double") * c.cast("double"), T.DoubleType())


def is_integer_text(c: Column) -> Column:
    """Text that is an optionally signed run of digits."""
    return c.rlike(_INTEGER_TEXT)


def int_from_text(c: Column) -> Column:
    """Digits (leading zeros allowed) to INT; null if not an INT-range integer."""
    return F.when(is_integer_text(c), c.try_cast("int"))


def finite_from_text(c: Column) -> Column:
    """Plain decimal text (no NaN, infinity or hex) to DOUBLE; null otherwise."""
    d = c.try_cast("double")
    return F.when(c.rlike(_DECIMAL_TEXT) & ~F.isnan(d) & (F.abs(d) != float("inf")), d)

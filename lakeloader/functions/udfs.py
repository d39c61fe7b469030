"""Typed Python UDFs, for logic that has no native expression.

Prefer the native forms in ``numeric``; these exist for caller-supplied
Python functions. ``typed_udf`` adds a null guard: null in, null out.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import functions as F
from pyspark.sql import types as T


def null_safe(f: Callable) -> Callable:
    """Wrap ``f`` so that a null argument returns null instead of raising."""
    def guarded(*args):
        if any(a is None for a in args):
            return None
        return f(*args)
    guarded.__name__ = getattr(f, "__name__", "guarded")
    return guarded


def typed_udf(f: Callable, return_type: T.DataType | str, arrow: bool = False):
    """A Python UDF with a declared result type.

    With ``arrow=False`` (pickled rows) a float returned from an
    INT-declared function becomes null, but an integer outside the INT range
    silently wraps around. The Arrow path coerces a float to an integer and
    raises on an out-of-range integer. The native forms in ``numeric`` give
    null in both cases.
    """
    return F.udf(null_safe(f), return_type, useArrow=arrow)


def square(x):
    """x squared, in the input's own Python type."""
    return x * x


def square_as_float(x):
    """x converted to float, then squared."""
    v = float(x)
    return v * v


def square_elements(xs):
    """Every element converted to float and squared; None elements stay None."""
    return [None if x is None else float(x) * float(x) for x in xs]

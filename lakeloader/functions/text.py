"""Text helpers: whitespace stripping, literal splitting and templating."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# (?U) makes \s match every Unicode white space character, as Python's
# str.strip does; Spark's trim() removes only the space character.
_LEADING_WS = r"(?U)\A\s+"
_TRAILING_WS = r"(?U)\s+\z"


def strip(c: Column) -> Column:
    """Remove white space (spaces, tabs, CR, Unicode spaces) at both ends."""
    return F.regexp_replace(F.regexp_replace(c, _LEADING_WS, ""), _TRAILING_WS, "")


def rstrip(c: Column) -> Column:
    """Remove white space at the right end only."""
    return F.regexp_replace(c, _TRAILING_WS, "")


def lstrip(c: Column) -> Column:
    """Remove white space at the left end only."""
    return F.regexp_replace(c, _LEADING_WS, "")


def drop_trailing_cr(c: Column) -> Column:
    """Drop one carriage return at the end of a line (CRLF line endings)."""
    return F.regexp_replace(c, r"\r\z", "")


def literal_pattern(sep: str) -> str:
    """A Java regex that matches ``sep`` literally."""
    return "\\Q" + sep + "\\E"


def split_on(c: Column, sep: str) -> Column:
    """Split on a literal separator, keeping empty tokens (also trailing ones)."""
    return F.split(c, literal_pattern(sep), -1)


def field(parts: Column, index: int) -> Column:
    """0-based array element, null when the array is shorter (never raises)."""
    return F.get(parts, index)


def format_rows(template: str, *cols: Column | str) -> Column:
    """Render columns through a printf-style template; null renders as 'null'."""
    return F.format_string(template, *cols)


def prefixed(prefix: str, c: Column) -> Column:
    """``prefix`` followed by the value rendered as text."""
    return F.concat(F.lit(prefix), c.cast("string"))


def null_if_sentinel(c: Column, sentinel: str) -> Column:
    """Null where the text equals ``sentinel`` (for one column only)."""
    return F.nullif(c, F.lit(sentinel))


def extract_groups(c: Column, pattern: str, names: list[str]) -> list[Column]:
    """Named capture groups of a whole-string pattern; '' when it does not match."""
    return [F.regexp_extract(c, pattern, i + 1).alias(n) for i, n in enumerate(names)]

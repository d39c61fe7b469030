"""Delimited-record parsing and validation with explicit bad-row policies.

Each parser takes a frame of raw lines ``(source, line_no, line, ...)`` and
returns typed rows plus a ``reject_reason`` column (null for valid rows), so
that callers can split valid and rejected rows, report rejects, or refuse a
whole load, all in one pass over the data.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloader.functions import text as tx
from lakeloader.functions.dates import parse_short_date
from lakeloader.functions.numeric import finite_from_text, int_from_text, is_integer_text

# A field after its comma. Quotes count only where a field begins with one,
# after spaces if any. Such a field ends at the first comma after the closing
# quote, or at the end of the line if no quote closes it.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CSV_FIELD = rf',( *"{_INSIDE_QUOTES}(?:"[^,]*+|\z)|[^,]*+)'


def csv_fields(line: Column) -> Column:
    """Quote-aware comma split, from left to right; each field without its
    quotes (a doubled quote inside becomes one quote) and without surrounding
    white space. Lines without a quote character take a plain split."""
    raw = F.when(F.instr(line, '"') == 0, F.split(line, ",", -1)).otherwise(
        F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_CSV_FIELD), F.lit(1)))

    def unquote(p: Column) -> Column:
        p = F.ltrim(p)
        inside = F.regexp_extract(p, f'^"({_INSIDE_QUOTES})', 1)
        after = F.regexp_extract(p, f'(?s)^"{_INSIDE_QUOTES}"?(.*)$', 1)
        return tx.strip(F.when(F.startswith(p, F.lit('"')), F.concat(F.replace(inside, F.lit('""'), F.lit('"')), after)).otherwise(p))

    return F.transform(raw, unquote)


# --- daily price feeds ------------------------------------------------------

PRICE_COLUMNS = ["date", "open", "high", "low", "close", "volume"]
PRICE_REASONS = ["fields", "date", "price", "volume"]


def data_lines(lines: DataFrame, line_col: str = "line", line_no_col: str = "line_no") -> DataFrame:
    """Drop each source's header (line 1) and lines that are empty once a
    trailing carriage return is removed; adds ``text``, the cleaned line."""
    cleaned = lines.withColumn("text", tx.drop_trailing_cr(F.col(line_col)))
    return cleaned.where((F.col(line_no_col) != 1) & (F.col("text") != ""))


def parse_price_lines(lines: DataFrame) -> DataFrame:
    """Typed price rows with the first failed check as ``reject_reason``.

    Checks, in order: at least 6 fields (extras ignored); field 1 an
    existing ``d-MMM-yy`` date; fields 2-5 decimal numbers that are finite as FLOAT; field 6
    ``-`` (no volume) or a whole number in INT range.
    """
    df = data_lines(lines).withColumn("_f", csv_fields(F.col("text")))

    def f(i: int) -> Column:
        return F.get(F.col("_f"), i)

    date = parse_short_date(f(0))
    as_float = [finite_from_text(f(i)).cast("float") for i in range(1, 5)]
    prices = [F.when(F.abs(p) != float("inf"), p) for p in as_float]
    vol_text = f(5)
    volume = F.when(vol_text == "-", F.lit(None).cast("int")).otherwise(int_from_text(vol_text))
    volume_ok = (vol_text == "-") | volume.isNotNull()
    reason = (F.when(F.size("_f") < 6, "fields")
              .when(date.isNull(), "date")
              .when(reduce(lambda a, b: a | b, [p.isNull() for p in prices]), "price")
              .when(~volume_ok, "volume"))
    return df.select(
        *[c for c in lines.columns],
        date.alias("date"),
        *[p.alias(n) for p, n in zip(prices, ["open", "high", "low", "close"])],
        volume.alias("volume"),
        reason.alias("reject_reason"),
    )


# --- name -> gender lookup files --------------------------------------------

def parse_lookup_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Two-field comma lines (no quoting, nothing trimmed) after the header,
    a trailing CR and empty lines are dropped. ``reject_reason`` is
    'fields' unless the line splits into exactly two fields."""
    df = data_lines(lines, line_col).withColumn("_f", tx.split_on(F.col("text"), ","))
    return df.select(
        *lines.columns,
        F.get(F.col("_f"), 0).alias("name"),
        F.get(F.col("_f"), 1).alias("gender"),
        F.when(F.size("_f") != 2, F.lit("fields")).alias("reject_reason"),
    )


def split_lookup_fields(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Lenient split: name is field 1 as is, gender field 2 stripped of white
    space (null when absent); header and empty lines skipped."""
    parts = tx.split_on(F.col(line_col), ",")
    return (lines.where((F.col("line_no") != 1) & (F.col(line_col) != ""))
            .select(*lines.columns,
                    F.get(parts, 0).alias("name"),
                    tx.strip(F.get(parts, 1)).alias("gender")))


# --- tab-separated (id, state, city) drops ----------------------------------

def parse_tsv_lines(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """Headerless TSV rows: trailing white space removed, split on tab; a
    line is good with at least 3 fields whose first is an INT-range integer
    (leading zeros allowed). Extra fields are ignored."""
    parts = tx.split_on(tx.rstrip(F.col(line_col)), "\t")
    df = lines.withColumn("_f", parts)
    id_text = F.get(F.col("_f"), 0)
    ident = int_from_text(id_text)
    reason = (F.when(F.size("_f") < 3, "fields")
              .when(~is_integer_text(id_text) | ident.isNull(), "id"))
    return df.select(*lines.columns, ident.alias("id"),
                     F.get(F.col("_f"), 1).alias("state"), F.get(F.col("_f"), 2).alias("city"),
                     reason.alias("reject_reason"))


def valid(df: DataFrame) -> DataFrame:
    """Rows that passed every check."""
    return df.where(F.col("reject_reason").isNull())


def rejected(df: DataFrame) -> DataFrame:
    """Rows that failed a check, with the reason."""
    return df.where(F.col("reject_reason").isNotNull())

"""Name -> gender lookup files: validate every line, then atomically
replace a SQL table with all rows, or fail without touching it.

Input: lookup lines ``(line_id, source_url, line_no, line)`` (table
``gender_lines``, or lines fetched from the file URLs). Line 1 of each file
is a header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.operators import records as rec
from lakeloader.session import load_table
from lakeloader.sinks import jdbc
from lakeloader.sources.urls import fetch_lines

TABLE = "gender_lines"
LOOKUP_TABLE_DDL = '"name" VARCHAR(32672), "gender" VARCHAR(32672)'


class BadLookupLines(ValueError):
    """The lookup files hold lines that do not split into two fields."""


def lookup_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, TABLE)


def bad_lines(lines: DataFrame) -> DataFrame:
    """Data lines that would make the refresh fail, as stored."""
    return rec.rejected(rec.parse_lookup_lines(lines)).select("line_id", "source_url", "line_no", "line")


def refresh_rows(lines: DataFrame) -> DataFrame:
    """(name, gender) for every valid data line, repeats kept."""
    return rec.valid(rec.parse_lookup_lines(lines)).select("name", "gender")


def refresh_from_lines(spark: SparkSession, lines: DataFrame, target: jdbc.JdbcTarget) -> int:
    """Validate every line first; only when all are good, replace the
    target's rows in one transaction. Returns the number of rows loaded."""
    parsed = rec.parse_lookup_lines(lines).checkpoint(eager=True)
    bad = rec.rejected(parsed)
    sample = bad.select("source_url", "line_no").limit(5).collect()
    if sample:
        where = ", ".join(f"{r.source_url}:{r.line_no}" for r in sample)
        raise BadLookupLines(f"lookup lines without exactly two fields, e.g. {where}")
    rows = rec.valid(parsed).select("name", "gender", "line_id")
    return jdbc.full_refresh(spark, rows, target, row_key=["line_id"])


def refresh_from_urls(spark: SparkSession, urls: DataFrame, target: jdbc.JdbcTarget | None = None,
                      url_col: str = "url") -> DataFrame:
    """Fetch every lookup file by URL (a failed fetch fails the job), then
    validate and refresh; returns the target's rows."""
    target = target or jdbc.local_target(spark, "name_gender", LOOKUP_TABLE_DDL)
    fetched = fetch_lines(urls, url_col).select(F.col("url").alias("source_url"), "line_no", "line")
    lines = fetched.withColumn("line_id", F.monotonically_increasing_id())
    refresh_from_lines(spark, lines, target)
    return jdbc.read_table(spark, target)


def refreshed_table(spark: SparkSession, root: str, target: jdbc.JdbcTarget | None = None) -> DataFrame:
    """Refresh the lookup table from the stored lines and read it back."""
    target = target or jdbc.local_target(spark, "name_gender", LOOKUP_TABLE_DDL)
    refresh_from_lines(spark, lookup_lines(spark, root), target)
    return jdbc.read_table(spark, target)


def split_fields(spark: SparkSession, root: str) -> DataFrame:
    """Lenient split of lookup lines into name and stripped gender."""
    return rec.split_lookup_fields(lookup_lines(spark, root)).select("line_id", "name", "gender")


def bad_lookup_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines of the stored lookup files that block a refresh."""
    return bad_lines(lookup_lines(spark, root))


def people_with_gender(spark: SparkSession, root: str, target: jdbc.JdbcTarget | None = None) -> DataFrame:
    """People with a gender looked up by first name in the refreshed table."""
    from lakeloader.plans.people import people, with_gender
    return with_gender(people(spark, root), refreshed_table(spark, root, target))


# --- The same results stated in SQL (DuckDB dialect, tables as views) -------

_DATA_LINES_SQL = r"""
WITH d AS (
  SELECT line_id, source_url, line_no, line, regexp_replace(line, '\r$', '') AS t
  FROM gender_lines WHERE line_no <> 1
), v AS (SELECT *, string_split(t, ',') AS f FROM d WHERE t <> '')
"""
REFRESHED_ROWS_SQL = _DATA_LINES_SQL + "SELECT f[1] AS name, f[2] AS gender FROM v WHERE len(f) = 2"
BAD_LINES_SQL = _DATA_LINES_SQL + "SELECT line_id, source_url, line_no, line FROM v WHERE len(f) <> 2"
SPLIT_FIELDS_SQL = r"""
SELECT line_id, string_split(line, ',')[1] AS name,
       regexp_replace(string_split(line, ',')[2], '^\s+|\s+$', '', 'g') AS gender
FROM gender_lines WHERE line_no <> 1 AND line <> ''
"""

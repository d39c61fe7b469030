"""Daily price feeds: validate CSV lines, load the first valid row per feed
and date into a keyed SQL table (insert-only), quarantine bad lines, and
analyse the loaded prices.

Input: price lines ``(feed, line_no, line)`` (table ``price_lines``, or
lines fetched from feed URLs). Line 1 of each feed is its header.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloader.functions.dates import shift_date
from lakeloader.operators import records as rec
from lakeloader.operators.relational import first_per_key
from lakeloader.session import load_table, work_dir
from lakeloader.sinks import jdbc
from lakeloader.sinks.files import write_files
from lakeloader.sources.urls import fetch_lines

TABLE = "price_lines"
KEYS = ["feed", "date"]
LOADED_COLUMNS = ["feed", "date", "open", "high", "low", "close", "volume"]

PRICE_TABLE_DDL = ('"feed" VARCHAR(256) NOT NULL, "date" DATE NOT NULL, "open" REAL, "high" REAL, '
                   '"low" REAL, "close" REAL, "volume" INTEGER, PRIMARY KEY ("feed", "date")')


def price_lines(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, TABLE)


def parsed(lines: DataFrame) -> DataFrame:
    """Every data line with its typed fields and first failed check."""
    return rec.parse_price_lines(lines)


def first_valid(parsed_lines: DataFrame) -> DataFrame:
    """The rows a load into an empty table inserts: per (feed, date) the
    valid row with the smallest line number."""
    valid = rec.valid(parsed_lines).select(*LOADED_COLUMNS, "line_no")
    return first_per_key(valid, KEYS, ["line_no"]).select(*LOADED_COLUMNS)


def loaded(spark: SparkSession, root: str) -> DataFrame:
    """The loaded price table computed from the price lines."""
    return first_valid(parsed(price_lines(spark, root)))


def load_lines(spark: SparkSession, lines: DataFrame, target: jdbc.JdbcTarget,
               quarantine: str | None = None) -> int:
    """Insert the first valid row of each unseen (feed, date) into the
    target; never update. Invalid lines are written to ``quarantine`` with
    their reason; they never stop the load. Returns the number inserted.

    The parsed lines are checkpointed once, so the quarantine and the load
    see the same fetch of each feed."""
    p = parsed(lines).checkpoint(eager=True)
    if quarantine:
        write_files(rec.rejected(p).select("feed", "line_no", "line", "reject_reason"),
                    quarantine, "parquet", mode="append")
    return jdbc.insert_new(spark, first_valid(p), target, KEYS)


def load_feeds(spark: SparkSession, feeds: DataFrame, target: jdbc.JdbcTarget | None = None,
               quarantine: str | None = None) -> DataFrame:
    """Fetch each feed ``(feed, url)`` as one text body, split it into lines
    and load them; returns the target table's rows."""
    target = target or jdbc.local_target(spark, "daily_prices", PRICE_TABLE_DDL)
    quarantine = quarantine or work_dir(spark, "price_quarantine")
    fetched = fetch_lines(feeds, "url")
    lines = fetched.join(feeds.select("feed", "url"), "url").select("feed", "line_no", "line")
    load_lines(spark, lines, target, quarantine)
    return jdbc.read_table(spark, target)


def rejects(spark: SparkSession, root: str) -> DataFrame:
    """Invalid data lines with the first failed check."""
    p = rec.rejected(parsed(price_lines(spark, root)))
    return p.select("feed", "line_no", "line", F.col("reject_reason").alias("reason"))


def load_report(spark: SparkSession, root: str) -> DataFrame:
    """Per feed: data lines, loaded rows, valid repeats of a date, rejects."""
    lines = price_lines(spark, root)
    p = parsed(lines)
    ok = F.col("reject_reason").isNull()
    stats = p.groupBy("feed").agg(
        F.count(F.lit(1)).alias("data_lines"),
        F.count_distinct(F.when(ok, F.col("date"))).alias("loaded"),
        F.count(F.when(ok, 1)).alias("_valid"),
        F.count(F.when(~ok, 1)).alias("rejected"))
    feeds = lines.select("feed").distinct()
    z = F.lit(0).cast("long")
    return feeds.join(stats, "feed", "left").select(
        "feed", F.coalesce("data_lines", z).alias("data_lines"), F.coalesce("loaded", z).alias("loaded"),
        F.coalesce(F.col("_valid") - F.col("loaded"), z).alias("repeats"),
        F.coalesce("rejected", z).alias("rejected"))


def missing_weekdays(spark: SparkSession, root: str) -> DataFrame:
    """Monday-Friday dates inside each feed's loaded range with no price."""
    got = loaded(spark, root).select("feed", "date")
    days = got.groupBy("feed").agg(F.min("date").alias("lo"), F.max("date").alias("hi")).select(
        "feed", F.explode(F.sequence("lo", "hi")).alias("date"))
    weekdays = days.where(F.dayofweek("date").between(2, 6))
    return weekdays.join(got, ["feed", "date"], "left_anti")


def next_week_close(spark: SparkSession, root: str) -> DataFrame:
    """Each loaded price with the same feed's close seven days later."""
    got = loaded(spark, root).select("feed", "date", "close")
    later = got.select("feed", F.col("date").alias("next_date"), F.col("close").alias("next_close"))
    return (got.withColumn("next_date", shift_date(F.col("date"), 7))
            .join(later, ["feed", "next_date"], "left")
            .select("feed", "date", "close", "next_date", "next_close"))


def daily_change(spark: SparkSession, root: str) -> DataFrame:
    """Close change against the previous loaded day of the same feed."""
    got = loaded(spark, root).select("feed", "date", "close")
    w = Window.partitionBy("feed").orderBy("date")
    prev = got.select("feed", "date", "close", F.lag("date").over(w).alias("prev_date"),
                      F.lag("close").over(w).alias("prev_close"))
    change = F.when(F.col("prev_close") != 0,
                    F.col("close").cast("double") / F.col("prev_close").cast("double") - 1)
    return prev.select("feed", "date", "prev_date", "prev_close", change.alias("change"))


def monthly_ohlc(spark: SparkSession, root: str) -> DataFrame:
    """Monthly bars per feed from the loaded daily prices: the open of the
    month's first day, highest high, lowest low, close of its last day,
    summed volume (days without volume add nothing) and the number of days."""
    got = loaded(spark, root).withColumn("month", F.trunc("date", "month"))
    return got.groupBy("feed", "month").agg(
        F.min_by("open", "date").alias("open"), F.max("high").alias("high"),
        F.min("low").alias("low"), F.max_by("close", "date").alias("close"),
        F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("days"))


def revised_days(spark: SparkSession, root: str) -> DataFrame:
    """Days whose price was sent again with other values, which the
    insert-only load ignores: the number of such lines, the loaded close, and
    the close of the day's last valid line."""
    valid = rec.valid(parsed(price_lines(spark, root)))
    sent = valid.groupBy(*LOADED_COLUMNS).agg(
        F.count(F.lit(1)).alias("n"), F.min("line_no").alias("first"), F.max("line_no").alias("last"))
    days = sent.groupBy(*KEYS).agg(
        (F.sum("n") - F.min_by("n", "first")).alias("revisions"),
        F.min_by("close", "first").alias("close"), F.max_by("close", "last").alias("last_close"))
    return days.where("revisions > 0")


def close_quantiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of close per feed (rank error
    at most 1/``accuracy`` of the feed's rows)."""
    q = F.percentile_approx("close", [0.5, 0.9], accuracy)
    return loaded(spark, root).groupBy("feed").agg(q.alias("q")).select(
        "feed", F.col("q")[0].alias("median"), F.col("q")[1].alias("p90"))


# --- The same results stated in SQL (DuckDB dialect, tables as views) -------

_NUM = r"(regexp_full_match({x}, '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') AND isfinite(TRY_CAST({x} AS DOUBLE)))"
_DATE_RE = r"^(\d{1,2})-([A-Za-z]{3})-(\d{2})$"
PARSED_PRICES_SQL = r"""
WITH d AS (
  SELECT feed, line_no, line, regexp_replace(line, '\r$', '') AS t
  FROM price_lines WHERE line_no <> 1
), s AS (
  SELECT feed, line_no, line,
         list_transform(
           regexp_extract_all(t, '(?:^|,)(\s*"(?:[^"]|"")*"\s*|[^,]*)', 1),
           lambda x: CASE WHEN regexp_full_match(trim(x, ' ' || chr(9)), '"(.*)"')
                     THEN replace(regexp_extract(trim(x, ' ' || chr(9)), '^"(.*)"$', 1), '""', '"')
                     ELSE trim(x, ' ' || chr(9)) END) AS f
  FROM d WHERE t <> ''
), parts AS (
  SELECT *, regexp_extract(coalesce(f[1], ''), '""" + _DATE_RE + r"""', ['d', 'm', 'y']) AS dmy
  FROM s
), typed AS (
  SELECT feed, line_no, line, f,
    CASE WHEN dmy.d <> '' AND list_position(
           ['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'], lower(dmy.m)) > 0
         THEN TRY_CAST(printf('%04d-%02d-%02d',
           TRY_CAST(dmy.y AS INT) + CASE WHEN TRY_CAST(dmy.y AS INT) >= 69 THEN 1900 ELSE 2000 END,
           list_position(['jan','feb','mar','apr','may','jun','jul','aug','sep','oct','nov','dec'],
                         lower(dmy.m)),
           TRY_CAST(dmy.d AS INT)) AS DATE) END AS date
  FROM parts
), checked AS (
  SELECT feed, line_no, line, date,
    CASE WHEN len(f) < 6 THEN 'fields'
         WHEN date IS NULL THEN 'date'
         WHEN NOT (""" + " AND ".join(_NUM.format(x=f"f[{i}]") for i in range(2, 6)) + r""") THEN 'price'
         WHEN NOT (f[6] = '-' OR (regexp_full_match(f[6], '[+-]?[0-9]+')
                   AND TRY_CAST(f[6] AS INTEGER) IS NOT NULL)) THEN 'volume' END AS reason,
    CAST(TRY_CAST(f[2] AS DOUBLE) AS FLOAT) AS open, CAST(TRY_CAST(f[3] AS DOUBLE) AS FLOAT) AS high,
    CAST(TRY_CAST(f[4] AS DOUBLE) AS FLOAT) AS low, CAST(TRY_CAST(f[5] AS DOUBLE) AS FLOAT) AS close,
    CASE WHEN f[6] = '-' THEN NULL ELSE TRY_CAST(f[6] AS INTEGER) END AS volume
  FROM typed
), loaded AS (
  SELECT feed, date, open, high, low, close, volume FROM (
    SELECT *, row_number() OVER (PARTITION BY feed, date ORDER BY line_no) AS r
    FROM checked WHERE reason IS NULL) WHERE r = 1
)
"""
LOADED_PRICES_SQL = PARSED_PRICES_SQL + "SELECT * FROM loaded"
MONTHLY_OHLC_SQL = PARSED_PRICES_SQL + """
SELECT feed, CAST(date_trunc('month', date) AS DATE) AS month, arg_min(open, date) AS open,
       max(high) AS high, min(low) AS low, arg_max(close, date) AS close,
       sum(volume)::BIGINT AS volume, count(*) AS days
FROM loaded GROUP BY ALL
"""
REJECTED_LINES_SQL = PARSED_PRICES_SQL + "SELECT feed, line_no, line, reason FROM checked WHERE reason IS NOT NULL"
LOAD_REPORT_SQL = PARSED_PRICES_SQL + """
, per_feed AS (
  SELECT feed, count(*) AS data_lines, count(DISTINCT date) FILTER (WHERE reason IS NULL) AS loaded,
         count(*) FILTER (WHERE reason IS NULL) AS valid, count(*) FILTER (WHERE reason IS NOT NULL) AS rejected
  FROM checked GROUP BY feed)
SELECT f.feed, coalesce(data_lines, 0) AS data_lines, coalesce(loaded, 0) AS loaded,
       coalesce(valid - loaded, 0) AS repeats, coalesce(rejected, 0) AS rejected
FROM (SELECT DISTINCT feed FROM price_lines) f LEFT JOIN per_feed p ON p.feed = f.feed
"""
MISSING_WEEKDAYS_SQL = PARSED_PRICES_SQL + """
, days AS (
  SELECT feed, CAST(unnest(generate_series(CAST(min(date) AS TIMESTAMP), CAST(max(date) AS TIMESTAMP),
                                           INTERVAL 1 DAY)) AS DATE) AS date
  FROM loaded GROUP BY feed)
SELECT d.feed, d.date FROM days d
WHERE isodow(d.date) <= 5
  AND NOT EXISTS (SELECT 1 FROM loaded l WHERE l.feed = d.feed AND l.date = d.date)
"""
NEXT_WEEK_CLOSE_SQL = PARSED_PRICES_SQL + """
SELECT a.feed, a.date, a.close, CAST(a.date + INTERVAL 7 DAY AS DATE) AS next_date, b.close AS next_close
FROM loaded a LEFT JOIN loaded b ON b.feed = a.feed AND b.date = CAST(a.date + INTERVAL 7 DAY AS DATE)
"""
DAILY_CHANGE_SQL = PARSED_PRICES_SQL + """
SELECT feed, date, prev_date, prev_close,
       CASE WHEN prev_close <> 0 THEN close::DOUBLE / prev_close::DOUBLE - 1 END AS change
FROM (SELECT feed, date, close, lag(date) OVER w AS prev_date, lag(close) OVER w AS prev_close
      FROM loaded WINDOW w AS (PARTITION BY feed ORDER BY date))
"""
REVISED_DAYS_SQL = PARSED_PRICES_SQL + """
SELECT l.feed, l.date,
       count(*) FILTER (WHERE row(c.open, c.high, c.low, c.close, c.volume)
                        IS DISTINCT FROM row(l.open, l.high, l.low, l.close, l.volume)) AS revisions,
       l.close, arg_max(c.close, c.line_no) AS last_close
FROM loaded l JOIN checked c ON c.feed IS NOT DISTINCT FROM l.feed AND c.date = l.date AND c.reason IS NULL
GROUP BY l.feed, l.date, l.close HAVING revisions > 0
"""

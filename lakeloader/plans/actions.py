"""User-action jobs: counts per action and hour (batch into a SQL table, or
streaming upserts), stream deduplication, enrichment and totals, format
conversion, partitioned layout, catalog tables and JSON handling.

Input table ``action_log``: ``event_id``, ``person_id``, ``action``, ``time``
(event time), ``received_at``, ``device``, ``props`` (JSON text), stored in
``received_at`` order.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.dates import utc_date
from lakeloader.functions.nested import json_fields, pack, parse_json, to_json_text
from lakeloader.operators.relational import first_per_key, group_count, windowed_count
from lakeloader.session import load_table, ship_this_package, table_path, unique_name, work_dir
from lakeloader.sinks import catalog, jdbc
from lakeloader.sinks.files import (TIMESTAMP_TEXT, content_digest, convert_format, read_files,
                                    read_written, write_files)
from lakeloader.sources.files import read_json
from lakeloader.sources.messages import decode_json_messages
from lakeloader.streaming import sinks as ss
from lakeloader.streaming.runner import ProgressRecorder, progress_rows, run_available
from lakeloader.streaming.sources import read_table_stream
from lakeloader.streaming.transforms import first_copies, first_copies_within

TABLE = "action_log"

ACTION_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("received_at", T.TimestampType()),
    T.StructField("device", T.StringType()),
    T.StructField("props", T.StringType()),
])
COLUMNS = ACTION_SCHEMA.fieldNames()

ENRICHED_SCHEMA = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("person_id", T.LongType()),
    T.StructField("action", T.StringType()),
    T.StructField("time", T.TimestampType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.LongType()),
])

HOURLY_TABLE_DDL = ('"action" VARCHAR(32672), "window_start" TIMESTAMP NOT NULL, '
                    '"window_end" TIMESTAMP NOT NULL, "n" BIGINT NOT NULL')
ACTION_COUNT_DDL = '"action" VARCHAR(32672), "n" BIGINT NOT NULL'


def actions(spark: SparkSession, root: str) -> DataFrame:
    return load_table(spark, root, TABLE)


def action_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """``action_log`` as a stream of new files, in file order."""
    return read_table_stream(spark, table_path(root, TABLE), ACTION_SCHEMA, max_files_per_trigger)


# --- hourly counts ------------------------------------------------------------

def hourly_counts(df: DataFrame) -> DataFrame:
    """Rows per action (exact text, null its own group) and one-hour UTC
    window; rows without event time are left out. Works on streams too."""
    return windowed_count(df.select("action", "time"), ["action"], "time", "1 hour")


def hourly_action_counts(spark: SparkSession, root: str, target: jdbc.JdbcTarget | None = None,
                         source: DataFrame | None = None) -> DataFrame:
    """Batch hourly counts that atomically replace a SQL table's rows.

    ``source`` replaces the action table, e.g. actions read from JSON files
    with ``read_json(spark, path, ACTION_SCHEMA)``."""
    target = target or jdbc.local_target(spark, "hourly_action_counts", HOURLY_TABLE_DDL)
    rows = source if source is not None else actions(spark, root)
    jdbc.full_refresh(spark, hourly_counts(rows), target)
    return jdbc.read_table(spark, target)


def hourly_action_counts_stream(spark: SparkSession, root: str, target: jdbc.JdbcTarget | None = None,
                                checkpoint: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Streaming hourly counts kept current in a SQL table: each micro-batch
    upserts the absolute counts of the windows it changed, so a replayed
    batch or a restart from ``checkpoint`` leaves the table correct."""
    target = target or jdbc.local_target(spark, "hourly_action_counts", HOURLY_TABLE_DDL)
    checkpoint = checkpoint or work_dir(spark, "hourly_stream") + "/checkpoint"
    counts = hourly_counts(stream if stream is not None else action_stream(spark, root))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(ss.upsert_jdbc(target, ["action", "window_start"])))
    run_available(writer, checkpoint)
    return jdbc.read_table(spark, target)


def watermarked_hourly_counts(stream: DataFrame, delay: str = "1 hour") -> DataFrame:
    """Hourly counts for append mode with a watermark of ``delay``: a window
    is emitted once the watermark passes its end, rows later than that are
    dropped, and state for closed windows is evicted."""
    timed = stream.where(F.col("time").isNotNull()).withWatermark("time", delay)
    counts = timed.groupBy("action", F.window("time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("n"))
    return counts.select("action", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "n")


def hourly_action_counts_watermarked(spark: SparkSession, root: str, out: str | None = None,
                                     delay: str = "1 hour") -> DataFrame:
    """The watermarked hourly count over the action stream, appended to
    Parquet; returns the windows written so far."""
    base = out or work_dir(spark, "hourly_watermarked")
    counts = watermarked_hourly_counts(action_stream(spark, root), delay)
    writer = counts.writeStream.outputMode("append").format("parquet").option("path", f"{base}/out")
    run_available(writer, f"{base}/checkpoint")
    return read_written(spark, f"{base}/out", counts.schema, declared=True)


# --- moving whole tables -------------------------------------------------------

ACTION_TABLE_DDL = ('"event_id" BIGINT, "person_id" BIGINT, "action" CLOB, "time" TIMESTAMP, '
                    '"received_at" TIMESTAMP, "device" CLOB, "props" CLOB')


def sql_export(spark: SparkSession, source: jdbc.JdbcTarget, out: str | None = None, split_by: str | None = None,
               readers: int = 8) -> DataFrame:
    """Export a SQL table of actions to Parquet partitioned by ``day``, the UTC
    date of ``time``, with several readers; returns the files' rows."""
    out = out or work_dir(spark, "action_export")
    rows = jdbc.read_table(spark, source, split_by, readers).select(*COLUMNS, utc_date(F.col("time")).alias("day"))
    write_files(rows, out, "parquet", partition_by=["day"])
    return spark.read.schema(rows.schema).parquet(out)


def count_by_layout(spark: SparkSession, root: str, day: str = "2024-03-15", out: str | None = None) -> DataFrame:
    """What one day's count costs on JSON text and on Parquet partitioned by
    day: (format, n, seconds). Both copies hold the whole table; writing them
    is not timed."""
    out = out or work_dir(spark, "action_layouts")
    rows = actions(spark, root)
    write_files(rows, f"{out}/json", "json")
    write_files(rows.withColumn("day", utc_date(F.col("time"))), f"{out}/parquet", "parquet", partition_by=["day"])
    found = []
    for name, one_day in (("json", on_day_json(spark, f"{out}/json", day)), ("parquet", on_day_parquet(spark, f"{out}/parquet", day))):
        start = time.perf_counter()
        n = one_day.count()
        found.append((name, n, time.perf_counter() - start))
    return spark.createDataFrame(found, "format string, n long, seconds double")


def on_day_json(spark: SparkSession, path: str, day: str) -> DataFrame:
    """Actions of one UTC day from JSON files, all of which are read."""
    return read_files(spark, path, "json", schema=ACTION_SCHEMA).where(utc_date(F.col("time")) == F.lit(day).cast("date"))


def on_day_parquet(spark: SparkSession, path: str, day: str) -> DataFrame:
    """Actions of one UTC day from that day's partition."""
    return spark.read.schema(T.StructType([*ACTION_SCHEMA.fields, T.StructField("day", T.DateType())])).parquet(path).where(
        F.col("day") == F.lit(day).cast("date"))


# --- streams --------------------------------------------------------------------

def stream_dedup(spark: SparkSession, root: str, out: str | None = None,
                 stream: DataFrame | None = None) -> DataFrame:
    """Drop redelivered events: keep the earliest-received copy of each
    event_id. The state store remembers every id seen; each micro-batch
    emits the first copy of the ids new in it, into its own output folder."""
    base = out or work_dir(spark, "action_dedup")
    stream = stream if stream is not None else action_stream(spark, root)
    firsts = first_copies(stream, ["event_id"], "received_at")
    writer = firsts.writeStream.outputMode("update").foreachBatch(ss.batch_folders(f"{base}/out"))
    run_available(writer, f"{base}/checkpoint")
    return read_written(spark, f"{base}/out", ACTION_SCHEMA)


def stream_dedup_expiring(spark: SparkSession, stream: DataFrame, out: str | None = None, hours: int = 24) -> DataFrame:
    """Drop actions that are delivered again within ``hours`` of the copy that
    was kept, from a stream in the order of receipt. Events are forgotten
    after that, so the state doesn't grow with the age of the stream."""
    base = out or work_dir(spark, "action_dedup_expiring")
    firsts = first_copies_within(stream, ["event_id"], "received_at", hours)
    writer = firsts.writeStream.outputMode("update").foreachBatch(ss.batch_folders(f"{base}/out"))
    run_available(writer, f"{base}/checkpoint")
    return read_written(spark, f"{base}/out", ACTION_SCHEMA)


def stream_enrich(spark: SparkSession, root: str, out: str | None = None,
                  stream: DataFrame | None = None) -> DataFrame:
    """Each streamed action with the acting person's name and age from the
    static people table (null when unknown).

    The join runs per micro-batch as a batch plan, so adaptive execution
    chooses it at run time: a broadcast of the people side while its
    measured size is under the threshold, otherwise a sort-merge join whose
    skewed partitions (a person with a large share of the actions) are
    split. Each micro-batch writes its own output folder."""
    base = out or work_dir(spark, "action_enrich")
    people = load_table(spark, root, "people").select("person_id", "name", "age")
    stream = stream if stream is not None else action_stream(spark, root)

    def enrich(batch: DataFrame) -> DataFrame:
        return batch.join(people, "person_id", "left").select(*ENRICHED_SCHEMA.fieldNames())

    writer = stream.writeStream.foreachBatch(ss.batch_folders(f"{base}/out", transform=enrich))
    run_available(writer, f"{base}/checkpoint")
    return read_written(spark, f"{base}/out", ENRICHED_SCHEMA)


def stream_total(spark: SparkSession, root: str, out: str | None = None,
                 stream: DataFrame | None = None) -> DataFrame:
    """Running count of all rows received, rewritten whole each trigger."""
    base = out or work_dir(spark, "action_total")
    stream = stream if stream is not None else action_stream(spark, root)
    total = stream.groupBy().agg(F.count(F.lit(1)).alias("n"))
    writer = total.writeStream.outputMode("complete").foreachBatch(ss.replace_files(f"{base}/out"))
    run_available(writer, f"{base}/checkpoint")
    return ss.read_current(spark, f"{base}/out", T.StructType([T.StructField("n", T.LongType(), False)]))


def counts_update_mode(spark: SparkSession, root: str, target: jdbc.JdbcTarget | None = None,
                       checkpoint: str | None = None, stream: DataFrame | None = None) -> DataFrame:
    """Per-action running counts in update mode, upserted by action."""
    target = target or jdbc.local_target(spark, "action_counts", ACTION_COUNT_DDL)
    checkpoint = checkpoint or work_dir(spark, "action_counts") + "/checkpoint"
    stream = stream if stream is not None else action_stream(spark, root)
    counts = stream.groupBy("action").agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.outputMode("update").foreachBatch(ss.upsert_jdbc(target, ["action"]))
    run_available(writer, checkpoint)
    return jdbc.read_table(spark, target)


def stream_foreach(spark: SparkSession, root: str, folder: str | None = None, writer=None) -> DataFrame:
    """Hand every streamed row to a row writer running on the executors.

    The default writer stores rows as JSON lines, one file per partition and
    epoch; the result is the distinct rows it received, read back.
    """
    base = folder or work_dir(spark, "action_foreach")
    if writer is None:
        ship_this_package(spark)
        writer = ss.FileLinesWriter(f"{base}/rows")
    rows = action_stream(spark, root).select(
        F.to_json(F.struct(*COLUMNS), {"timestampFormat": TIMESTAMP_TEXT}).alias("value"))
    run_available(rows.writeStream.foreach(writer), f"{base}/checkpoint")
    return (read_files(spark, f"{base}/rows", "json", schema=ACTION_SCHEMA,
                       options={"timestampFormat": TIMESTAMP_TEXT, "pathGlobFilter": "*.jsonl"})
            .distinct())


def stream_progress(spark: SparkSession, root: str, checkpoint: str | None = None,
                    max_files_per_trigger: int = 1, stream: DataFrame | None = None) -> DataFrame:
    """Run a stream over the actions to the end (waiting with a time limit),
    then report one row per completed micro-batch that read input."""
    checkpoint = checkpoint or work_dir(spark, "action_progress") + "/checkpoint"
    stream = stream if stream is not None else action_stream(spark, root, max_files_per_trigger)
    recorder = ProgressRecorder()
    spark.streams.addListener(recorder)
    try:
        query = run_available(stream.writeStream.format("noop"), checkpoint)
        query.stop()
        reports = recorder.reports(query)
    finally:
        spark.streams.removeListener(recorder)
    return progress_rows(spark, reports)


# --- files and formats -----------------------------------------------------

def json_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Action rows from JSON-lines files, schema inferred from the data; a
    column that no row has a value for is null."""
    found = read_json(spark, path)
    return found.select(*[c if c in found.columns else F.lit(None).cast("string").alias(c) for c in COLUMNS])


def decode_messages(messages: DataFrame) -> DataFrame:
    """Action rows decoded from binary JSON message values."""
    return decode_json_messages(messages, ACTION_SCHEMA).select(*COLUMNS)


def format_convert(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Copies of the action table in ORC, JSON and CSV, each verified to read
    back equal to the source; returns the CSV copy read back."""
    out = out or work_dir(spark, "action_formats")
    src = actions(spark, root)
    digest = content_digest(src).first()
    copies = {fmt: convert_format(spark, src, f"{out}/{fmt}", fmt, source_digest=digest)
              for fmt in ("orc", "json", "csv")}
    return copies["csv"]


def partitioned_write(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Action rows as Parquet partitioned by UTC event day, counted per
    partition from the files read back."""
    out = out or work_dir(spark, "action_by_day")
    write_files(actions(spark, root).withColumn("day", utc_date(F.col("time"))), out, "parquet",
                partition_by=["day"])
    back = read_files(spark, out, "parquet")
    return group_count(back.select(F.col("day").cast("date").alias("day")), ["day"])


def daily_counts(df: DataFrame) -> DataFrame:
    """Rows per UTC day and action (rows without time left out)."""
    return group_count(df.where(F.col("time").isNotNull())
                       .select(utc_date(F.col("time")).alias("day"), "action"), ["day", "action"])


def _namespace(spark: SparkSession, base: str) -> str:
    return catalog.ensure_namespace(spark, unique_name("actions"), f"{base}/db")


def daily_saved_table(spark: SparkSession, root: str, name: str = "daily_action_counts",
                      base: str | None = None) -> DataFrame:
    """Daily action counts saved as a persistent table and read back by name."""
    ns = _namespace(spark, base or work_dir(spark, "action_tables"))
    return catalog.save_as_table(daily_counts(actions(spark, root)), f"{ns}.{name}")


def describe_saved(spark: SparkSession, root: str, base: str | None = None) -> DataFrame:
    """Columns of the action table once saved to the catalog."""
    ns = _namespace(spark, base or work_dir(spark, "action_tables"))
    catalog.save_as_table(actions(spark, root), f"{ns}.actions")
    return catalog.describe_columns(spark, f"{ns}.actions")


def catalog_listing(spark: SparkSession, root: str, table: str = "actions", view: str | None = None,
                    base: str | None = None) -> DataFrame:
    """Create a private namespace holding the action table, register people
    as a session view, and list both with their temporary flags."""
    ns = _namespace(spark, base or work_dir(spark, "action_tables"))
    view = view or unique_name("people_view")
    catalog.save_as_table(actions(spark, root), f"{ns}.{table}")
    catalog.share_view(load_table(spark, root, "people"), view)
    listed = catalog.list_objects(spark, ns)
    wanted = [table.lower(), view.lower()]
    return listed.where(F.lower("table_name").isin(wanted)).select(
        "namespace", F.lower("table_name").alias("table_name"), "is_temporary")


# --- JSON and nesting -----------------------------------------------------

def rows_as_json(spark: SparkSession, root: str) -> DataFrame:
    """Each whole row as a JSON object (null columns omitted)."""
    df = actions(spark, root)
    return df.select("event_id", to_json_text(F.struct(*COLUMNS)).alias("json"))


def nested_columns(spark: SparkSession, root: str) -> DataFrame:
    """(action, device) and (time, received_at) packed into two structs."""
    return actions(spark, root).select("event_id", pack("what", "action", "device"),
                                       pack("at", "time", "received_at"))


PROPS_SCHEMA = T.StructType([T.StructField("page", T.StringType()),
                             T.StructField("ms", T.LongType()),
                             T.StructField("tags", T.ArrayType(T.StringType()))])


def props_parsed(spark: SparkSession, root: str) -> DataFrame:
    """Action properties parsed with a declared schema into typed columns."""
    parsed = parse_json(F.col("props"), PROPS_SCHEMA)
    return actions(spark, root).select("event_id", F.inline_outer(F.array(parsed)))


def props_fields(spark: SparkSession, root: str) -> DataFrame:
    """Top-level ``page`` and ``ms`` of the property JSON, as text."""
    return actions(spark, root).select("event_id", json_fields(F.col("props"), "page", "ms"))


# Categories of action names: the default lookup for category counts.
ACTION_CATEGORIES = [
    ("Open", "navigation"), ("Close", "navigation"), ("Click", "navigation"), ("Scroll", "navigation"),
    ("Search", "discovery"), ("Purchase", "commerce"), ("Login", "session"), ("Logout", "session"),
    ("Share", "content"), ("Download", "content"),
]


def category_counts(spark: SparkSession, root: str, lookup=None) -> DataFrame:
    """Rows per category of a small local lookup (pandas frame or list of
    (action, category) pairs); unknown or null actions count under a null
    category. Spark broadcasts the lookup if it is small enough."""
    pairs = ACTION_CATEGORIES if lookup is None else lookup
    cats = spark.createDataFrame(pairs, "action string, category string")
    joined = actions(spark, root).select("action").join(cats, "action", "left")
    return group_count(joined.select("category"), ["category"])


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC event day: rows, rows received more than an hour after their
    event time, and the largest delay in whole seconds (rounded down)."""
    df = actions(spark, root).where(F.col("time").isNotNull())
    delay_us = F.unix_micros("received_at") - F.unix_micros("time")
    return df.groupBy(utc_date(F.col("time")).alias("day")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(delay_us > 3_600_000_000, 1)).alias("late"),
        F.max(F.floor(delay_us / F.lit(1_000_000))).cast("long").alias("max_delay_s"))


def sessions(spark: SparkSession, root: str) -> DataFrame:
    """Each person's actions in sessions, which end where more than 30
    minutes pass without an action. Of an event's copies the first received
    one counts; events without time are left out.

    Two actions in one half-hour slot always share a session, so events are
    first reduced to their slots. However many actions a person has, the
    window over a person then sees at most 48 rows a day.
    """
    events = first_per_key(actions(spark, root).select("event_id", "person_id", "time", "received_at"),
                           ["event_id"], ["received_at"]).where(F.col("time").isNotNull())
    slots = events.groupBy("person_id", F.window("time", "30 minutes").alias("slot")).agg(
        F.min("time").alias("first"), F.max("time").alias("last"), F.count(F.lit(1)).alias("n"))
    person = Window.partitionBy("person_id").orderBy("first")
    pause_us = F.unix_micros("first") - F.unix_micros(F.lag("last").over(person))
    numbered = slots.withColumn("starts", F.when(pause_us > 1_800_000_000, 1).otherwise(0)).withColumn(
        "session", F.sum("starts").over(person))
    return numbered.groupBy("person_id", "session").agg(
        F.min("first").alias("session_start"), F.max("last").alias("session_end"),
        F.sum("n").alias("n_events")).drop("session")


# --- The same results stated in SQL (DuckDB dialect, tables as views) -------

_ACTION_COLUMNS_SQL = ("event_id, person_id, action, timezone('UTC', time) AS time, "
                       "timezone('UTC', received_at) AS received_at, device, props")
ALL_ACTIONS_SQL = f"SELECT {_ACTION_COLUMNS_SQL} FROM action_log"
DISTINCT_ACTIONS_SQL = f"SELECT DISTINCT {_ACTION_COLUMNS_SQL} FROM action_log"
FIRST_RECEIVED_COPY_SQL = f"""
SELECT {_ACTION_COLUMNS_SQL} FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS r FROM action_log
) WHERE r = 1
"""
HOURLY_COUNTS_SQL = """
SELECT action, date_trunc('hour', timezone('UTC', time)) AS window_start,
       date_trunc('hour', timezone('UTC', time)) + INTERVAL 1 HOUR AS window_end, count(*) AS n
FROM action_log WHERE time IS NOT NULL GROUP BY ALL
"""
COUNTS_PER_ACTION_SQL = "SELECT action, count(*) AS n FROM action_log GROUP BY action"
TOTAL_ROWS_SQL = "SELECT count(*) AS n FROM action_log"
ENRICHED_SQL = """
SELECT a.event_id, a.person_id, a.action, timezone('UTC', a.time) AS time, p.name, p.age
FROM action_log a LEFT JOIN people p ON p.person_id = a.person_id
"""
DAILY_COUNTS_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, action, count(*) AS n
FROM action_log WHERE time IS NOT NULL GROUP BY ALL
"""
ROWS_PER_EVENT_DAY_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS n FROM action_log GROUP BY ALL
"""
DESCRIBED_COLUMNS_SQL = """
SELECT * FROM (VALUES (1, 'event_id', 'bigint'), (2, 'person_id', 'bigint'), (3, 'action', 'string'),
  (4, 'time', 'timestamp'), (5, 'received_at', 'timestamp'), (6, 'device', 'string'),
  (7, 'props', 'string')) t(position, col_name, data_type)
"""
NESTED_COLUMNS_SQL = """
SELECT event_id, {'action': action, 'device': device} AS what,
       {'time': timezone('UTC', time), 'received_at': timezone('UTC', received_at)} AS at
FROM action_log
"""
PROPS_FIELDS_SQL = """
SELECT event_id,
       CASE WHEN json_valid(props) THEN json_extract_string(props, '$.page') END AS page,
       CASE WHEN json_valid(props) THEN json_extract_string(props, '$.ms') END AS ms
FROM action_log
"""
PROPS_PARSED_SQL = """
SELECT event_id,
  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
       THEN json_extract_string(props, '$.page') END AS page,
  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
        AND json_type(props, '$.ms') IN ('BIGINT', 'UBIGINT')
       THEN json_extract(props, '$.ms')::BIGINT END AS ms,
  CASE WHEN json_valid(props) AND json_type(props) = 'OBJECT'
        AND json_type(props, '$.tags') = 'ARRAY'
       THEN json_extract_string(props, '$.tags[*]') END AS tags
FROM action_log
"""
CATEGORY_COUNTS_SQL = """
WITH lookup(action, category) AS (VALUES ('Open', 'navigation'), ('Close', 'navigation'),
  ('Click', 'navigation'), ('Scroll', 'navigation'), ('Search', 'discovery'),
  ('Purchase', 'commerce'), ('Login', 'session'), ('Logout', 'session'),
  ('Share', 'content'), ('Download', 'content'))
SELECT l.category, count(*) AS n FROM action_log a LEFT JOIN lookup l ON l.action = a.action
GROUP BY l.category
"""
LATE_ARRIVALS_SQL = """
SELECT CAST(timezone('UTC', time) AS DATE) AS day, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(time) > 3600000000) AS late,
       max(floor((epoch_us(received_at) - epoch_us(time)) / 1000000.0))::BIGINT AS max_delay_s
FROM action_log WHERE time IS NOT NULL GROUP BY ALL
"""
SESSIONS_SQL = f"""
WITH events AS (SELECT person_id, time FROM ({FIRST_RECEIVED_COPY_SQL}) WHERE time IS NOT NULL),
marked AS (
  SELECT person_id, time,
         coalesce(time - lag(time) OVER (PARTITION BY person_id ORDER BY time) > INTERVAL 30 MINUTE, true) AS starts
  FROM events),
numbered AS (
  SELECT person_id, time, count(*) FILTER (WHERE starts) OVER (PARTITION BY person_id ORDER BY time) AS session
  FROM marked)
SELECT person_id, min(time) AS session_start, max(time) AS session_end, count(*) AS n_events
FROM numbered GROUP BY person_id, session
"""

"""Audit-log jobs: flatten delivered envelope files into event rows, land
them as date-partitioned Parquet (batch or streaming), and query them.

Input table ``audit_lines``: one delivered file per row, with ``line_id``,
``source_path``, ``account_id``, ``zone``, ``delivered_at`` and ``body`` (the
file's JSON envelope).
"""

from __future__ import annotations

import math
import time

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloader.functions.nested import map_value, pluck
from lakeloader.operators import audit as au
from lakeloader.operators.relational import count_and_first, group_count, top_n_per_group, windowed_count
from lakeloader.session import load_table, table_path, unique_name, work_dir
from lakeloader.sinks import catalog
from lakeloader.sinks.files import read_files, write_files
from lakeloader.sources.files import sql_on_path
from lakeloader.streaming.runner import run_available
from lakeloader.streaming.sources import read_stream, read_table_stream

TABLE = "audit_lines"

# Columns checked on the flattened output (all 25 are written).
CHECKED_COLUMNS = ["timestamp", "eventID", "eventName", "eventSource", "eventTime", "awsRegion",
                   "errorCode", "readOnly", "recipientAccountId", "requestParameters", "resources",
                   "sourceIPAddress", "userAgent", "date"]


def audit_records(spark: SparkSession, root: str, keep: list[str] | None = None,
                  position: str | None = None, fields: list[str] | None = None) -> DataFrame:
    """All records of all delivered files, redeliveries included; only the
    record paths in ``fields`` are parsed when given."""
    return au.flatten_bodies(load_table(spark, root, TABLE), keep=keep, position=position, fields=fields)


def write_audit_parquet(records: DataFrame, out: str) -> str:
    """Overwrite ``out`` with the 25 output columns, partitioned by date."""
    return write_files(records.select(*au.OUTPUT_COLUMNS), out, "parquet",
                       mode="overwrite", partition_by=["date"])


def batch_to_parquet(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Backfill: flatten every delivered file once and write date-partitioned
    Parquet; returns the written rows read back."""
    out = out or work_dir(spark, "audit_parquet")
    write_audit_parquet(audit_records(spark, root), out)
    return read_files(spark, out, "parquet").select(*CHECKED_COLUMNS)


def stream_to_parquet(spark: SparkSession, root: str, out: str, checkpoint: str,
                      max_files_per_trigger: int = 100):
    """The streaming audit job: new delivered files -> flattened rows ->
    date-partitioned Parquet, committed per micro-batch and restartable
    from ``checkpoint``. Returns the started query (runs until the input
    available at start is consumed)."""
    schema = load_table(spark, root, TABLE).schema
    lines = read_table_stream(spark, table_path(root, TABLE), schema, max_files_per_trigger)
    rows = au.flatten_bodies(lines).select(*au.OUTPUT_COLUMNS)
    writer = (rows.writeStream.format("parquet").option("path", out)
              .partitionBy("date").outputMode("append")
              .option("checkpointLocation", checkpoint).trigger(availableNow=True))
    return writer.start()


def delivered_files_rows(spark: SparkSession, input_path: str, max_files_per_trigger: int = 100,
                         glob: str | None = None) -> DataFrame:
    """A stream of the flattened rows of delivered files themselves: new text
    files under ``input_path``, one JSON envelope per line.

    Lines are parsed like the bodies of the batch job, so both give equal
    rows, also for nested values that are kept as text."""
    lines = read_stream(spark, input_path, "text", "value string", max_files_per_trigger, glob)
    return au.flatten_bodies(lines, body="value").select(*au.OUTPUT_COLUMNS)


def delivered_files_writer(spark: SparkSession, input_path: str, out: str, max_files_per_trigger: int = 100,
                           glob: str | None = None):
    """The streaming audit job over delivered files, not started yet: their
    rows -> Parquet in ``out``, partitioned by date."""
    rows = delivered_files_rows(spark, input_path, max_files_per_trigger, glob)
    return rows.writeStream.format("parquet").option("path", out).partitionBy("date").outputMode("append")


def stream_files_to_parquet(spark: SparkSession, input_path: str, out: str | None = None,
                            max_files_per_trigger: int = 100) -> DataFrame:
    """Stream all files delivered under ``input_path`` to date-partitioned
    Parquet; returns all columns of the rows written so far. Called again with
    the same ``out``, it reads only newer files."""
    base = out or work_dir(spark, "audit_files")
    run_available(delivered_files_writer(spark, input_path, f"{base}/out", max_files_per_trigger), f"{base}/checkpoint")
    return read_files(spark, f"{base}/out", "parquet").select(*au.OUTPUT_COLUMNS)


ROWS_PER_DATE_SQL = "SELECT CAST(date AS DATE) AS date, count(*) AS n FROM {src} GROUP BY date"


def rows_per_date(spark: SparkSession, root: str, out: str | None = None,
                  checkpoint: str | None = None, poll_s: float = 0.5,
                  timeout_s: float | None = None, on_poll=None) -> DataFrame:
    """Run the streaming audit job and, while it runs, count rows per date
    of its committed output by path with batch SQL. Returns the final count
    once the stream has consumed every delivered file."""
    base = work_dir(spark, "audit_stream")
    out = out or f"{base}/out"
    checkpoint = checkpoint or f"{base}/checkpoint"
    query = stream_to_parquet(spark, root, out, checkpoint)
    return query_while_running(spark, query, out, poll_s, timeout_s, on_poll)


def query_while_running(spark: SparkSession, query, out: str, poll_s: float = 0.5,
                        timeout_s: float | None = None, on_poll=None) -> DataFrame:
    """Count rows per date of a running stream's Parquet output ``out``
    every ``poll_s`` seconds (each snapshot goes to ``on_poll`` when given),
    wait for the stream to finish, and return the final count. With
    ``timeout_s``, a stream that takes longer is stopped and raises."""
    deadline = math.inf if timeout_s is None else time.time() + timeout_s
    while query.isActive and time.time() < deadline:
        # Reading the sink folder honours its commit log: only files of
        # completed micro-batches are visible. Before the first commit the
        # folder is missing or holds no data file yet.
        if query.lastProgress is not None:
            try:
                snapshot = sql_on_path(spark, "parquet", out, ROWS_PER_DATE_SQL).collect()
                if on_poll is not None:
                    on_poll(snapshot)
            except AnalysisException as e:
                if e.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
                    raise
        time.sleep(poll_s)
    if query.isActive:
        query.stop()
        raise TimeoutError("audit stream did not finish in time")
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return sql_on_path(spark, "parquet", out, ROWS_PER_DATE_SQL)


def events_unique(spark: SparkSession, root: str) -> DataFrame:
    """One row per distinct eventID: the copy from the earliest-delivered
    file (then smaller line_id, then earlier position), with the count of
    all copies."""
    recs = audit_records(spark, root, keep=["line_id", "delivered_at"], position="pos",
                         fields=["eventID", "eventName", "eventSource", "recipientAccountId",
                                 "userIdentity.arn"])
    recs = recs.where(F.col("eventID").isNotNull()).select(
        F.col("eventID").alias("event_id"), "timestamp", F.col("eventName").alias("event_name"),
        F.col("eventSource").alias("event_source"), F.col("recipientAccountId").alias("account_id"),
        F.col("userIdentity.arn").alias("user_arn"), "delivered_at", "line_id", "pos")
    first = count_and_first(recs, ["event_id"], ["delivered_at", "line_id", "pos"], "copies")
    return first.select("event_id", "timestamp", "event_name", "event_source", "account_id",
                        "user_arn", "copies")


def delivery_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per UTC event day: records with a parsed time, how many were
    delivered more than an hour after they happened, and the largest
    delivery lag in whole seconds (rounded down). This is the figure a
    stream's watermark delay is chosen from."""
    recs = audit_records(spark, root, keep=["delivered_at"], fields=[]).where(
        F.col("timestamp").isNotNull())
    lag_us = F.unix_micros("delivered_at") - F.unix_micros("timestamp")
    return recs.groupBy("date").agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(lag_us > 3_600_000_000, 1)).alias("late"),
        F.max(F.floor(lag_us / F.lit(1_000_000))).cast("long").alias("max_lag_s"))


def error_summary(spark: SparkSession, root: str) -> DataFrame:
    """Failed calls per UTC day, service and error code."""
    recs = audit_records(spark, root, fields=["errorCode", "eventSource"]).where(
        F.col("errorCode").isNotNull())
    return group_count(recs.select("date", F.col("eventSource").alias("event_source"),
                                   F.col("errorCode").alias("error_code")),
                       ["date", "event_source", "error_code"])


def hourly_event_counts(spark: SparkSession, root: str) -> DataFrame:
    """Records per event name and one-hour UTC window."""
    recs = audit_records(spark, root, fields=["eventName"]).select(
        F.col("eventName").alias("event_name"), "timestamp")
    return windowed_count(recs, ["event_name"], "timestamp", "1 hour")


def request_params(spark: SparkSession, root: str) -> DataFrame:
    """One row per request-parameter entry of each record."""
    recs = audit_records(spark, root, fields=["eventID", "requestParameters"])
    return recs.select(F.col("eventID").alias("event_id"),
                       F.explode("requestParameters").alias("param_key", "param_value"))


def resource_fields(spark: SparkSession, root: str) -> DataFrame:
    """Resource ARNs in order, the first ARN, and the bucket name parameter."""
    recs = audit_records(spark, root, fields=["eventID", "resources", "requestParameters"])
    return recs.select(
        F.col("eventID").alias("event_id"),
        pluck(F.col("resources"), "ARN").alias("arns"),
        F.get(F.col("resources"), 0)["ARN"].alias("first_arn"),
        map_value(F.col("requestParameters"), "bucketName").alias("bucket_name"))


def identity_fields(spark: SparkSession, root: str) -> DataFrame:
    """Caller identity fields pulled from nested paths into flat columns."""
    recs = audit_records(spark, root, fields=["eventID", "userIdentity"])
    ui = "userIdentity"
    return recs.select(
        F.col("eventID").alias("event_id"),
        F.col(f"{ui}.type").alias("identity_type"),
        F.col(f"{ui}.userName").alias("user_name"),
        F.col(f"{ui}.accountId").alias("account_id"),
        F.col(f"{ui}.sessionContext.sessionIssuer.userName").alias("issuer_user_name"),
        F.col(f"{ui}.sessionContext.attributes.mfaAuthenticated").alias("mfa_authenticated"),
        F.col(f"{ui}.webIdFederationData.federatedProvider").alias("federated_provider"))


def path_fields(spark: SparkSession, root: str) -> DataFrame:
    """Account, zone, delivery date and file name parsed from object paths."""
    lines = load_table(spark, root, TABLE)
    return lines.select("line_id", *au.path_fields(F.col("source_path")))


def distinct_ips_approx(spark: SparkSession, root: str, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct source IPs per account and UTC day (HyperLogLog++,
    relative standard deviation ``rsd``)."""
    recs = audit_records(spark, root, fields=["recipientAccountId", "sourceIPAddress"])
    return recs.groupBy(F.col("recipientAccountId").alias("account_id"), "date").agg(
        F.approx_count_distinct("sourceIPAddress", rsd).alias("distinct_ips"))


def new_caller_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Per caller and day: distinct source addresses, and how many of them
    the caller had used on no earlier day. All sessions of a role are one
    caller. A sudden rise of new addresses can mean stolen credentials."""
    arn, issuer = "userIdentity.arn", "userIdentity.sessionContext.sessionIssuer.arn"
    recs = audit_records(spark, root, fields=[arn, issuer, "sourceIPAddress"]).select(
        F.coalesce(issuer, arn).alias("caller"), "date", F.col("sourceIPAddress").alias("address")).dropna()
    # An address has at most one entry per calendar day here.
    used = recs.groupBy("caller", "address").agg(F.collect_set("date").alias("dates"))
    days = used.select("caller", F.explode("dates").alias("date"), F.array_min("dates").alias("first"))
    return days.groupBy("caller", "date").agg(
        F.count(F.lit(1)).alias("addresses"), F.count_if(F.col("date") == F.col("first")).alias("new_addresses"))


def top_users_per_account(spark: SparkSession, root: str, n: int = 3) -> DataFrame:
    """The ``n`` caller identities with most records per account."""
    recs = audit_records(spark, root, fields=["recipientAccountId", "userIdentity.arn"]).select(
        F.col("recipientAccountId").alias("account_id"), F.col("userIdentity.arn").alias("user_arn"))
    counts = group_count(recs.where(F.col("account_id").isNotNull() & F.col("user_arn").isNotNull()),
                         ["account_id", "user_arn"])
    ranked = top_n_per_group(counts, ["account_id"], [F.desc("n"), F.asc("user_arn")], n)
    return ranked.select("account_id", "rank", "user_arn", "n")


def unparsed_files(spark: SparkSession, root: str, audit_out: str | None = None) -> DataFrame:
    """Delivered files that yield no records, with the reason. The listing is
    written as Parquet beside the audit output folder ``audit_out``
    (``<audit_out>_quarantine``) so those files can be set aside."""
    audit_out = audit_out or work_dir(spark, "audit") + "/events"
    out = audit_out.rstrip("/") + "_quarantine"
    lines = load_table(spark, root, TABLE)
    listing = (lines.select("line_id", "source_path", au.unparsed_reason(F.col("body")).alias("reason"))
               .where(F.col("reason").isNotNull()))
    write_files(listing, out, "parquet", mode="overwrite")
    return read_files(spark, out, "parquet")


def account_day_grid(spark: SparkSession, root: str) -> DataFrame:
    """Record counts for every account on every day of the observed range,
    zeros included.

    Counts are reduced to one row per (account, day) and checkpointed; the
    day range is two scalars from that small table, and each account's days
    are generated with ``sequence`` and matched to the counts by an
    equi-join, so no pair set is ever formed by a cross join.
    """
    recs = audit_records(spark, root, fields=["recipientAccountId"]).where(
        F.col("recipientAccountId").isNotNull() & F.col("timestamp").isNotNull())
    counts = group_count(recs.select(F.col("recipientAccountId").alias("account_id"), "date"),
                         ["account_id", "date"]).checkpoint(eager=True)
    lo, hi = counts.agg(F.min("date"), F.max("date")).first()
    if lo is None:
        return counts.select("account_id", "date", "n").limit(0)
    grid = counts.select("account_id").distinct().select(
        "account_id", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("date"))
    return (grid.join(counts, ["account_id", "date"], "left")
            .select("account_id", "date", F.coalesce("n", F.lit(0)).cast("long").alias("n")))


def _external_table(spark: SparkSession, location: str) -> str:
    ns = catalog.ensure_namespace(spark, unique_name("audit"), f"{location}_ns")
    table = f"{ns}.events"
    ddl = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in au.RECORD_SCHEMA.fields)
    catalog.create_table(spark, table, f"`timestamp` timestamp, {ddl}, `date` date",
                         partitioned_by="date", location=location)
    return table


PARTITION_COUNT_SQL = "SELECT date, count(*) AS n FROM {table} GROUP BY date"


def partitions_register(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Define an external date-partitioned table over already written audit
    Parquet, register the partition folders found on storage, and count
    rows per partition."""
    out = out or work_dir(spark, "audit_external")
    write_audit_parquet(audit_records(spark, root), out)
    table = _external_table(spark, out)
    catalog.register_partitions(spark, table)
    return spark.sql(PARTITION_COUNT_SQL.format(table=table))


def partition_relocate(spark: SparkSession, root: str, out: str | None = None,
                       rows_per_file: int = 1_000_000) -> DataFrame:
    """Compact the latest date partition of the audit table and move it.

    The partition's rows are rewritten into about ``rows_per_file`` rows per
    file in another folder, and the table's partition is then pointed at
    that folder, so readers switch from the many small stream files to the
    compacted copy in one catalog change. Returns rows per partition, with
    a flag on the relocated one; the counts are unchanged."""
    out = out or work_dir(spark, "audit_relocate")
    recs = audit_records(spark, root)
    write_audit_parquet(recs, f"{out}/table")
    table = _external_table(spark, f"{out}/table")
    catalog.register_partitions(spark, table)
    latest = spark.table(table).agg(F.max("date")).first()[0]
    if latest is None:
        return spark.sql(PARTITION_COUNT_SQL.format(table=table)).withColumn("relocated", F.lit(False))
    partition = spark.table(table).where(F.col("date") == F.lit(latest)).drop("date")
    files = max(1, -(-partition.count() // rows_per_file))
    moved = f"{out}/compacted/date={latest.isoformat()}"
    write_files(partition.repartition(files), moved, "parquet", mode="overwrite")
    catalog.relocate_partition(spark, table, {"date": latest.isoformat()}, moved)
    counts = spark.sql(PARTITION_COUNT_SQL.format(table=table))
    return counts.withColumn("relocated", F.col("date") == F.lit(latest))


EVENT_SOURCE_SQL = ("SELECT eventSource AS event_source, count(*) AS n FROM {src} "
                    "GROUP BY eventSource")


def sql_on_output_path(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Count records per event source straight from the audit Parquet
    output, addressed by path in the SQL text."""
    out = out or work_dir(spark, "audit_by_path")
    write_audit_parquet(audit_records(spark, root), out)
    return sql_on_path(spark, "parquet", out, EVENT_SOURCE_SQL)


# --- The same results stated in SQL (DuckDB dialect, tables as views) -------

_RECORD_STRUCTURE = ('{"Records":[{"eventID":"VARCHAR","eventName":"VARCHAR","eventSource":"VARCHAR",'
                     '"eventTime":"VARCHAR","errorCode":"VARCHAR","recipientAccountId":"VARCHAR",'
                     '"sourceIPAddress":"VARCHAR","userIdentity":{"arn":"VARCHAR",'
                     '"sessionContext":{"sessionIssuer":{"arn":"VARCHAR"}}}}]}')
AUDIT_RECORDS_SQL = r"""
WITH f AS (
  SELECT line_id, delivered_at,
         CASE WHEN json_valid(body) AND json_type(body) = 'OBJECT'
              THEN from_json(body, '""" + _RECORD_STRUCTURE + r"""').Records END AS recs
  FROM audit_lines
), r AS (
  SELECT line_id, delivered_at, unnest(recs) AS rec, generate_subscripts(recs, 1) AS pos FROM f
), records AS (
  SELECT line_id, delivered_at, pos, rec.eventID AS event_id, rec.eventName AS event_name,
         rec.eventSource AS event_source, rec.errorCode AS error_code,
         rec.recipientAccountId AS account_id, rec.sourceIPAddress AS source_ip,
         rec.userIdentity.arn AS user_arn,
         rec.userIdentity.sessionContext.sessionIssuer.arn AS issuer_arn,
         CASE WHEN regexp_full_match(rec.eventTime,
                     '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}(:?\d{2})?)?')
              THEN date_trunc('second', timezone('UTC', TRY_CAST(
                CASE WHEN regexp_matches(rec.eventTime, 'T.*(Z|[+-]\d{2}(:?\d{2})?)$') THEN rec.eventTime
                     ELSE rec.eventTime || 'Z' END AS TIMESTAMPTZ))) END AS ts
  FROM r
)
"""
DELIVERY_LAG_SQL = AUDIT_RECORDS_SQL + """
SELECT CAST(ts AS DATE) AS date, count(*) AS n,
       count(*) FILTER (WHERE epoch_us(delivered_at) - epoch_us(ts) > 3600000000) AS late,
       max(floor((epoch_us(delivered_at) - epoch_us(ts)) / 1000000.0))::BIGINT AS max_lag_s
FROM records WHERE ts IS NOT NULL GROUP BY ALL
"""
HOURLY_EVENT_COUNTS_SQL = AUDIT_RECORDS_SQL + """
SELECT event_name, date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS n
FROM records WHERE ts IS NOT NULL GROUP BY ALL
"""
ERROR_SUMMARY_SQL = AUDIT_RECORDS_SQL + """
SELECT CAST(ts AS DATE) AS date, event_source, error_code, count(*) AS n
FROM records WHERE error_code IS NOT NULL GROUP BY ALL
"""
RECORDS_PER_DATE_SQL = AUDIT_RECORDS_SQL + "SELECT CAST(ts AS DATE) AS date, count(*) AS n FROM records GROUP BY ALL"
RECORDS_PER_SOURCE_SQL = AUDIT_RECORDS_SQL + "SELECT event_source, count(*) AS n FROM records GROUP BY ALL"
TOP_USERS_SQL = AUDIT_RECORDS_SQL + """
SELECT account_id, rank, user_arn, n FROM (
  SELECT account_id, user_arn, n,
         CAST(row_number() OVER (PARTITION BY account_id ORDER BY n DESC, user_arn) AS INTEGER) AS rank
  FROM (SELECT account_id, user_arn, count(*) AS n FROM records
        WHERE account_id IS NOT NULL AND user_arn IS NOT NULL GROUP BY ALL)
) WHERE rank <= 3
"""
EVENTS_UNIQUE_SQL = AUDIT_RECORDS_SQL + """
SELECT event_id, ts AS timestamp, event_name, event_source, account_id, user_arn, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY delivered_at, line_id, pos) AS r,
         count(*) OVER (PARTITION BY event_id) AS copies
  FROM records WHERE event_id IS NOT NULL
) WHERE r = 1
"""
ACCOUNT_DAY_GRID_SQL = AUDIT_RECORDS_SQL + """
, kept AS (SELECT account_id, CAST(ts AS DATE) AS date FROM records
           WHERE account_id IS NOT NULL AND ts IS NOT NULL)
, counts AS (SELECT account_id, date, count(*) AS n FROM kept GROUP BY ALL)
, grid AS (
  SELECT account_id, CAST(unnest(generate_series(
           CAST((SELECT min(date) FROM kept) AS TIMESTAMP),
           CAST((SELECT max(date) FROM kept) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS date
  FROM (SELECT DISTINCT account_id FROM kept))
SELECT g.account_id, g.date, coalesce(c.n, 0) AS n
FROM grid g LEFT JOIN counts c ON c.account_id = g.account_id AND c.date = g.date
"""
UNPARSED_FILES_SQL = """
SELECT line_id, source_path,
       CASE WHEN NOT json_valid(body) OR json_type(body) <> 'OBJECT' THEN 'invalid_json'
            WHEN coalesce(json_type(body, '$.Records'), 'NULL') <> 'ARRAY' THEN 'no_records'
            ELSE 'empty_records' END AS reason
FROM audit_lines
WHERE NOT json_valid(body) OR json_type(body) <> 'OBJECT'
   OR coalesce(json_type(body, '$.Records'), 'NULL') <> 'ARRAY'
   OR json_array_length(body, '$.Records') = 0
"""
PATH_FIELDS_SQL = r"""
SELECT line_id,
  regexp_extract(source_path, '^AuditLogs/(\d{12})/Trail/([^/]+)/(\d{4})/(\d{2})/(\d{2})/(.+)$', 1) AS path_account,
  regexp_extract(source_path, '^AuditLogs/(\d{12})/Trail/([^/]+)/(\d{4})/(\d{2})/(\d{2})/(.+)$', 2) AS path_zone,
  TRY_CAST(regexp_replace(source_path,
    '^AuditLogs/(\d{12})/Trail/([^/]+)/(\d{4})/(\d{2})/(\d{2})/(.+)$', '\3-\4-\5') AS DATE) AS path_date,
  regexp_extract(source_path, '^AuditLogs/(\d{12})/Trail/([^/]+)/(\d{4})/(\d{2})/(\d{2})/(.+)$', 6) AS file_name
FROM audit_lines
"""
NEW_CALLER_ADDRESSES_SQL = AUDIT_RECORDS_SQL + """
, used AS (
  SELECT DISTINCT coalesce(issuer_arn, user_arn) AS caller, CAST(ts AS DATE) AS date, source_ip FROM records
  WHERE coalesce(issuer_arn, user_arn) IS NOT NULL AND ts IS NOT NULL AND source_ip IS NOT NULL)
SELECT caller, date, count(*) AS addresses, count(*) FILTER (WHERE date = first) AS new_addresses
FROM (SELECT *, min(date) OVER (PARTITION BY caller, source_ip) AS first FROM used) GROUP BY caller, date
"""

"""A daily summary of actions that is kept up to date by scheduled runs.

Each run takes in the actions received since the last one. Most belong to that
day, but some are late and change earlier days. Only days with new events are
summed up and written again; all others keep their files.

Two tables are kept. One holds every event once, as first received. It tells
which events are new, and a day's persons can't be counted without it. The
other is the summary that readers use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.dates import utc_date
from lakeloader.operators.relational import first_per_key
from lakeloader.plans.actions import actions
from lakeloader.session import work_dir
from lakeloader.sinks import snapshots

EVENTS = T.StructType().add("event_id", "long").add("action", "string").add("person_id", "long").add(
    "received_on", "date").add("day", "date")
SUMMARY = T.StructType().add("action", "string").add("events", "long").add("people", "long").add(
    "updated_on", "date").add("day", "date")


def summary_of(events: DataFrame) -> DataFrame:
    """Events and persons per day and action. ``updated_on`` is the day on
    which the latest of the day's events was received."""
    counts = events.groupBy("day", "action").agg(
        F.count(F.lit(1)).alias("events"), F.countDistinct("person_id").alias("people"), F.max("received_on").alias("updated_on"))
    latest = F.max("updated_on").over(Window.partitionBy("day"))
    return counts.withColumn("updated_on", latest).select(*SUMMARY.fieldNames())


def refresh_summary(spark: SparkSession, received: DataFrame, table: str) -> list[dt.date]:
    """One run: take in newly received actions and bring the summary up to
    date; returns the days that were written again.

    A day is written again if the summary counts fewer events than are stored.
    So a repeated run changes nothing, and one that failed between the two
    tables is made good by the next attempt. Events without a time are
    remembered, but belong to no day. ``event_id`` is never null.
    """
    first = first_per_key(received.select("event_id", "action", "person_id", "time", "received_at"), ["event_id"], ["received_at"])
    rows = first.select("event_id", "action", "person_id", utc_date(F.col("received_at")).alias("received_on"),
                        utc_date(F.col("time")).alias("day"))
    snapshots.insert_new_rows(spark, rows, f"{table}/events", ["event_id"], ["day"])
    stored = snapshots.read_snapshot(spark, f"{table}/events", EVENTS).where(F.col("day").isNotNull())
    summed = snapshots.read_snapshot(spark, f"{table}/summary", SUMMARY)
    counts = stored.groupBy("day").agg(F.count(F.lit(1)).alias("n")).join(
        summed.groupBy("day").agg(F.sum("events").alias("known")), "day", "left")
    days = sorted(r["day"] for r in counts.where(~F.col("n").eqNullSafe(F.col("known"))).select("day").collect())
    if days:
        snapshots.replace_partitions(f"{table}/summary", summary_of(stored.where(F.col("day").isin(days))), "day")
    return days


def daily_refresh(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """One run per day on which actions were received, earliest first; returns
    the summary after the last one."""
    table = table or work_dir(spark, "action_summary")
    log = actions(spark, root)
    received_on = utc_date(F.col("received_at"))
    for (day,) in log.select(received_on.alias("day")).distinct().orderBy("day").collect():
        start = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
        own = (F.col("received_at") >= F.lit(start)) & (F.col("received_at") < F.lit(start + dt.timedelta(days=1)))
        refresh_summary(spark, log.where(own), table)
    return snapshots.read_snapshot(spark, f"{table}/summary", SUMMARY).select("day", "action", "events", "people", "updated_on")


# The summary stated in SQL (DuckDB dialect, tables as views).
DAILY_SUMMARY_SQL = """
WITH first AS (
  SELECT * FROM action_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), e AS (SELECT *, CAST(time AS DATE) AS day, CAST(received_at AS DATE) AS received_on FROM first WHERE time IS NOT NULL
), s AS (SELECT day, action, count(*) AS events, count(DISTINCT person_id) AS people, max(received_on) AS latest FROM e GROUP BY ALL)
SELECT day, action, events, people, max(latest) OVER (PARTITION BY day) AS updated_on FROM s
"""

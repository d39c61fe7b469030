"""What persons do over time: which searches lead to purchases, and who comes
back in later weeks.

Input table ``action_log`` (see ``plans.actions``). One person can have a large
share of all rows, so no step gathers more than one person's day in a task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloader.functions.dates import utc_date
from lakeloader.functions.text import strip
from lakeloader.operators.relational import first_per_key
from lakeloader.plans.actions import actions


def last_before(rows: DataFrame, person: str, at: str, value: str) -> DataFrame:
    """For rows that have a null ``value``, the latest value of the same person
    strictly before ``at``; rows with a value only serve as such.

    ``value`` is a struct that begins with its time, so the latest is the
    largest. Each day is worked on by itself: it starts from the latest value
    of all days before, which a small table of one row per person and day
    gives.
    """
    dated = rows.where(F.col(person).isNotNull() | F.col(value).isNull()).withColumn("_day", utc_date(F.col(at)))
    earlier = Window.partitionBy(person).orderBy("_day").rowsBetween(Window.unboundedPreceding, -1)
    carried = dated.groupBy(person, "_day").agg(F.max(value).alias(value)).withColumn(value, F.max(value).over(earlier))
    start = carried.where(F.col(value).isNotNull()).select(person, "_day", value)
    # At equal times, rows that look for a value come before those that have
    # one, and what was carried into the day comes first of all.
    own = dated.unionByName(start, allowMissingColumns=True)
    before = Window.partitionBy(person, "_day").orderBy(F.col(at).asc_nulls_first(), F.col(value).isNotNull())
    found = own.withColumn("_wanted", F.col(value).isNull()).withColumn(
        value, F.max(value).over(before.rowsBetween(Window.unboundedPreceding, 0)))
    return found.where("_wanted").drop("_wanted", "_day")


def purchase_last_search(spark: SparkSession, root: str) -> DataFrame:
    """Each purchase with the same person's last search before it. Of an event
    that was delivered again, the first copy counts."""
    log = actions(spark, root).select("event_id", "person_id", "action", "time", "received_at")
    kind = F.lower(strip(F.col("action")))
    events = first_per_key(log, ["event_id"], ["received_at"]).where(F.col("time").isNotNull() & kind.isin("purchase", "search"))
    search = F.when(kind == "search", F.struct("time", "event_id"))
    found = last_before(events.select("event_id", "person_id", "time", search.alias("search")), "person_id", "time", "search")
    return found.select("event_id", "person_id", "time", F.col("search.event_id").alias("search_event_id"),
                        F.col("search.time").alias("search_time"))


def weekly_retention(spark: SparkSession, root: str) -> DataFrame:
    """Of the persons first seen in a week, how many are active in each week
    from then on. Weeks begin on Monday, UTC."""
    monday = F.date_trunc("week", F.col("time")).cast("date")
    weeks = actions(spark, root).where("time is not null").groupBy("person_id").agg(F.collect_set(monday).alias("weeks"))
    active = weeks.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week"))
    counts = active.groupBy("cohort_week", "week").agg(F.count(F.lit(1)).alias("active"))
    # All persons of a cohort are active in its first week.
    size = F.first("active").over(Window.partitionBy("cohort_week").orderBy("week"))
    later = (F.datediff("week", "cohort_week") / 7).cast("int")
    return counts.select("cohort_week", later.alias("weeks_later"), "active", size.alias("cohort_size"))


# --- The same results stated in SQL (DuckDB dialect, tables as views) -------

PURCHASE_LAST_SEARCH_SQL = r"""
WITH first AS (
  SELECT * FROM action_log QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY received_at) = 1
), e AS (SELECT *, lower(regexp_replace(action, '^\s+|\s+$', '', 'g')) AS kind FROM first WHERE time IS NOT NULL
), s AS (SELECT person_id, time, max(event_id) AS event_id FROM e WHERE kind = 'search' GROUP BY ALL)
SELECT p.event_id, p.person_id, p.time, s.event_id AS search_event_id, s.time AS search_time
FROM (SELECT * FROM e WHERE kind = 'purchase') p ASOF LEFT JOIN s ON p.person_id = s.person_id AND p.time > s.time
"""
WEEKLY_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT person_id, CAST(date_trunc('week', time) AS DATE) AS week FROM action_log WHERE time IS NOT NULL
), c AS (SELECT *, min(week) OVER (PARTITION BY person_id) AS cohort_week FROM w
), sizes AS (SELECT cohort_week, count(DISTINCT person_id) AS cohort_size FROM c GROUP BY ALL)
SELECT cohort_week, CAST(date_diff('day', cohort_week, week) // 7 AS INTEGER) AS weeks_later, count(*) AS active, any_value(cohort_size)
FROM c JOIN sizes USING (cohort_week) GROUP BY cohort_week, week
"""

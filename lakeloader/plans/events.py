"""Product events: how many events of each type happened in each hour.

Input table ``events``: ``event_id``, ``ts`` (timestamp without zone, read
as UTC), ``user_id``, ``event_type``, ``value``, ``props``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakeloader.operators.relational import windowed_count
from lakeloader.session import load_table

TABLE = "events"


def hourly_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Events per type and one-hour window, windows as [start, end)."""
    events = load_table(spark, root, TABLE).select("event_type", "ts")
    return windowed_count(events, ["event_type"], "ts", "1 hour")


# --- The same result stated in SQL (DuckDB dialect, tables as views) --------

HOURLY_TYPE_COUNTS_SQL = """
SELECT event_type, date_trunc('hour', ts) AS window_start,
       date_trunc('hour', ts) + INTERVAL 1 HOUR AS window_end, count(*) AS n
FROM events WHERE ts IS NOT NULL GROUP BY ALL
"""

"""The daily summary of actions, kept up to date run by run."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from lakeloader.plans import action_summary as summary
from lakeloader.session import load_table
from lakeloader.sinks import snapshots
from tests.compare import assert_same, bag, duck


@pytest.mark.parametrize("folder", ["odd"])
def test_runs_give_what_one_computation_gives(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    assert_same(summary.daily_refresh(spark, root), duck(root), summary.DAILY_SUMMARY_SQL)


def received(spark, rows):
    """Actions made up for the test: (event_id, day it happened, day received)."""
    at = lambda day: None if day is None else dt.datetime(2024, 5, day, 12)
    return spark.createDataFrame([(k, "view", 7, at(day), at(on)) for k, day, on in rows],
                                 "event_id long, action string, person_id long, time timestamp, received_at timestamp")


def stored(spark, table):
    rows = snapshots.read_snapshot(spark, f"{table}/summary", summary.SUMMARY, ["_metadata.file_path"]).collect()
    return {r.day.day: (r.events, r.people, r.updated_on.day, r.file_path) for r in rows}


def test_only_days_with_new_events_are_written(spark, scratch):
    days = lambda rows: [d.day for d in summary.refresh_summary(spark, received(spark, rows), scratch)]
    assert days([(1, 1, 2), (2, 2, 2), (3, None, 2)]) == [1, 2]
    first = stored(spark, scratch)
    late = [(4, 1, 3), (2, 1, 3), (3, 2, 3), (5, 3, 3)]  # 2 and 3 came before, with other times
    assert days(late) == [1, 3]
    second = stored(spark, scratch)
    assert second[2] == first[2] and second[1][:3] == (2, 1, 3) and second[3][:3] == (1, 1, 3)
    assert days(late) == [] and days([]) == [] and stored(spark, scratch) == second


def test_a_run_that_failed_between_the_tables_is_made_good(spark, scratch, monkeypatch):
    rows = received(spark, [(1, 1, 2), (2, 2, 2)])
    with monkeypatch.context() as m:
        m.setattr(snapshots, "replace_partitions", lambda *_: (_ for _ in ()).throw(OSError("disk full")))
        with pytest.raises(OSError):
            summary.refresh_summary(spark, rows, scratch)
    assert stored(spark, scratch) == {}
    assert len(summary.refresh_summary(spark, rows, scratch)) == 2 and set(stored(spark, scratch)) == {1, 2}


def test_partitions_are_replaced_one_by_one(spark, scratch):
    rows = lambda *pairs: spark.createDataFrame(pairs, "n int, day string")
    for new in (rows((1, "a"), (1, "b"), (1, None)), rows((2, "b")), rows((3, "a"), (3, "b")), rows((4, None)), rows((0, "x")).limit(0)):
        snapshots.replace_partitions(scratch, new, "day")
    found = snapshots.read_snapshot(spark, scratch, rows((0, "")).schema)
    assert bag(found.collect()) == {(3, "a"): 1, (3, "b"): 1, (4, None): 1}
    assert len(snapshots.published(scratch)[0]) == 2

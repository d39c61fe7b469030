"""The running word count, stopped and started again."""

import pytest

from lakeloader.plans import words
from tests.compare import bag


@pytest.mark.parametrize("stop_after", [0, 1, 2, 5])
def test_restart_counts_each_line_once(spark, scratch, stop_after):
    lines = ["a b  a", "", None, "b A\t", "a"]
    rows = spark.createDataFrame([(k, None, text) for k, text in enumerate(lines)], words.LINES_SCHEMA)
    for part in ("line_id < 2", "line_id = 2", "line_id > 2"):
        rows.where(part).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
    found = words.restarted_counts(spark, f"{scratch}/in", f"{scratch}/out", stop_after)
    assert bag(found.collect()) == bag(words.token_counts(rows).collect()) == {
        ("a", 3): 1, ("b", 2): 1, ("", 2): 1, ("A\t", 1): 1}

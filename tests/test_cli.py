"""The command-line runner."""

import os

from lakeloader.__main__ import main


def test_runner_writes_a_job_result(spark, data_dir, scratch):
    out = os.path.join(scratch, "counts")
    main(["people:count_by_age", os.path.join(data_dir, "sf0.001"), "--out", out])
    back = spark.read.parquet(out)
    assert back.columns == ["age", "n"]
    assert back.agg({"n": "sum"}).first()[0] == spark.read.parquet(
        os.path.join(data_dir, "sf0.001", "people.parquet")).count()

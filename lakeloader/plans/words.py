"""Running token counts over a stream of text lines, whole each trigger
(complete mode), restartable from a checkpoint, and a ranked variant.

Input table ``text_lines``: ``line_id``, ``arrived_at``, ``value``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloader.functions.text import split_on
from lakeloader.operators.relational import sequence_rank
from lakeloader.session import table_path, work_dir
from lakeloader.streaming import sinks as ss
from lakeloader.streaming.runner import run_available, run_batches
from lakeloader.streaming.sources import read_stream, read_table_stream

TABLE = "text_lines"
LINES_SCHEMA = T.StructType([T.StructField("line_id", T.LongType()),
                             T.StructField("arrived_at", T.TimestampType()),
                             T.StructField("value", T.StringType())])


COUNTS_SCHEMA = T.StructType([T.StructField("word", T.StringType()),
                              T.StructField("count", T.LongType(), False)])
RANKED_SCHEMA = T.StructType([*COUNTS_SCHEMA.fields, T.StructField("rank", T.IntegerType())])


def tokens(lines: DataFrame, col: str = "value") -> DataFrame:
    """One row per token split on the single space character: repeated,
    leading or trailing spaces give empty tokens; null lines give none.
    Case, punctuation and Unicode form are kept."""
    return lines.select(F.explode(split_on(F.col(col), " ")).alias("word"))


def token_counts(lines: DataFrame) -> DataFrame:
    """Occurrences per token (partial counts are combined before the shuffle)."""
    return tokens(lines).groupBy("word").count()


def line_stream(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    return read_table_stream(spark, table_path(root, TABLE), LINES_SCHEMA, max_files_per_trigger)


def running_counts(spark: SparkSession, root: str, out: str | None = None,
                   stream: DataFrame | None = None) -> DataFrame:
    """Run the streaming count to the end of the input and return the last
    complete result."""
    base = out or work_dir(spark, "word_counts")
    stream = stream if stream is not None else line_stream(spark, root)
    writer = token_counts(stream).writeStream.outputMode("complete").foreachBatch(
        ss.replace_files(f"{base}/out"))
    run_available(writer, f"{base}/checkpoint")
    return ss.read_current(spark, f"{base}/out", COUNTS_SCHEMA)


def restarted_counts(spark: SparkSession, input_path: str, out: str | None = None, stop_after: int = 1) -> DataFrame:
    """Count the lines of Parquet files file by file, stop after some
    micro-batches, and go on from the checkpoint; returns the last complete
    result. No line is lost or counted twice, wherever the stop falls."""
    base = out or work_dir(spark, "word_restart")
    stream = lambda: read_stream(spark, input_path, "parquet", LINES_SCHEMA, 1)
    writer = token_counts(stream()).writeStream.outputMode("complete").foreachBatch(ss.replace_files(f"{base}/out"))
    run_batches(writer, f"{base}/checkpoint", stop_after)
    return running_counts(spark, input_path, base, stream())


def rank_order() -> list:
    """Count descending, then word ascending in code-point order."""
    return [F.desc("count"), F.asc("word")]


def ranked_counts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Running counts sorted after aggregation (complete mode), each token
    ranked 1..N by count descending then word."""
    base = out or work_dir(spark, "word_ranks")
    counts = token_counts(line_stream(spark, root))
    writer = counts.writeStream.outputMode("complete").foreachBatch(
        ss.replace_files(f"{base}/out", transform=lambda b: sequence_rank(b, rank_order())))
    run_available(writer, f"{base}/checkpoint")
    return ss.read_current(spark, f"{base}/out", RANKED_SCHEMA).orderBy("rank")

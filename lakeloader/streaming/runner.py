"""Start, drive and observe streaming queries."""

from __future__ import annotations

import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery, StreamingQueryListener


def run_available(writer: DataStreamWriter, checkpoint: str, timeout_s: float | None = None) -> StreamingQuery:
    """Process everything available now, in bounded micro-batches, then stop.
    With ``timeout_s``, a stream that takes longer is stopped and raises.

    Restarting with the same ``checkpoint`` resumes after the last committed
    batch, so old input is neither lost nor counted twice.
    """
    query = (writer.option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if timeout_s is None:
        query.awaitTermination()
    elif not query.awaitTermination(timeout_s):
        query.stop()
        raise TimeoutError(f"stream did not finish within {timeout_s} s")
    if query.exception() is not None:
        raise RuntimeError(f"stream failed: {query.exception()}")
    return query


def start_periodic(writer: DataStreamWriter, checkpoint: str, interval: str = "10 seconds") -> StreamingQuery:
    """Start a long-running stream triggered every ``interval``."""
    return (writer.option("checkpointLocation", checkpoint)
            .trigger(processingTime=interval).start())


def run_batches(writer: DataStreamWriter, checkpoint: str, n: int = 1) -> int:
    """Process at most ``n`` micro-batches, then stop. A later start with the
    same ``checkpoint`` goes on behind them. Returns how many were done, which
    is less than ``n`` where the input ended."""
    for done in range(n):
        # The first micro-batch starts at once, the next would only in a day.
        query = writer.option("checkpointLocation", checkpoint).trigger(processingTime="1 day").start()
        try:
            while query.isActive and query.lastProgress is None and not query.status["message"].startswith("Waiting"):
                time.sleep(0.02)
            if query.exception() is not None:
                raise RuntimeError(f"stream failed: {query.exception()}")
            if query.lastProgress is None or not query.lastProgress.numInputRows:
                return done
        finally:
            query.stop()
    return n


def watch(query: StreamingQuery, look: Callable[[], None], pause_s: float = 0.5) -> None:
    """Call ``look`` again and again while ``query`` works off its input, then
    stop the query. The first call comes while the query runs."""
    with ThreadPoolExecutor(1) as pool:
        finished = pool.submit(query.processAllAvailable)
        try:
            while True:
                look()
                if finished.done():
                    break
                time.sleep(pause_s)
            finished.result()
        finally:
            query.stop()


PROGRESS_SCHEMA = T.StructType([
    T.StructField("batch_id", T.LongType()),
    T.StructField("num_input_rows", T.LongType()),
    T.StructField("duration_ms", T.LongType()),
])


class ProgressRecorder(StreamingQueryListener):
    """Keeps every progress report of the streams started while it is
    registered (``recentProgress`` keeps only the last hundred), and notes
    when each stream has terminated."""

    def __init__(self):
        self._reports: dict[str, list[tuple[int, int, int]]] = {}
        self._ended: dict[str, threading.Event] = {}
        self._lock = threading.Lock()

    def _ended_event(self, query_id: str) -> threading.Event:
        with self._lock:
            return self._ended.setdefault(query_id, threading.Event())

    def onQueryStarted(self, event) -> None:
        self._ended_event(str(event.id))

    def onQueryProgress(self, event) -> None:
        p = event.progress
        with self._lock:
            self._reports.setdefault(str(p.id), []).append(
                (int(p.batchId), int(p.numInputRows or 0), int(p.batchDuration or 0)))

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._ended_event(str(event.id)).set()

    def reports(self, query: StreamingQuery, wait_s: float = 60) -> list[tuple[int, int, int]]:
        """All reports of ``query``, once its termination has been seen."""
        if not self._ended_event(str(query.id)).wait(wait_s):
            raise TimeoutError(f"the end of the stream was not reported within {wait_s} s")
        with self._lock:
            return list(self._reports.get(str(query.id), []))


def progress_rows(spark: SparkSession, reports) -> DataFrame:
    """One row per completed micro-batch that read input: id, rows read and
    the batch's wall-clock duration. ``reports`` are (batch id, rows,
    duration) tuples, small metadata held on the driver; a ``StreamingQuery``
    is accepted too and read through its recent progress."""
    if isinstance(reports, StreamingQuery):
        reports = [(int(p.batchId), int(p.numInputRows or 0), int(p.batchDuration or 0))
                   for p in reports.recentProgress]
    rows = {b: (b, n, d) for b, n, d in reports if n > 0}
    return spark.createDataFrame(sorted(rows.values()), PROGRESS_SCHEMA)

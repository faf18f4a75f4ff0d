"""Record health metrics for every stream and micro-batch in a table."""

import logging
import math
import time
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from queue import SimpleQueue
from threading import Condition

import pyarrow as pa
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
    StreamingQueryListener,
    StreamingQueryProgress,
)

from curbflow.sinks.staging import new_load_id
from curbflow.sinks.stores import LAKE, WAREHOUSE, Stores, WriteAttempt
from curbflow.streaming.runner import make_load_id

log = logging.getLogger(__name__)

_SCHEMA = pa.schema(
    {
        "stream": pa.string(),
        "batch_id": pa.int64(),
        "completed": pa.bool_(),
        "started_at": pa.timestamp("us", "UTC"),
        "input_rows": pa.int64(),
        "input_rows_per_second": pa.float64(),
        "processed_rows_per_second": pa.float64(),
        "batch_seconds": pa.float64(),
        "warehouse_rows": pa.int64(),
        "warehouse_seconds": pa.float64(),
        "lake_rows": pa.int64(),
        "lake_seconds": pa.float64(),
        "failed_writes": pa.int64(),
        "state_rows": pa.int64(),
        "state_bytes": pa.int64(),
        "late_groups": pa.int64(),
    }
)

# How long to wait for Spark to deliver the final progress events of stopped queries.
_DELIVERY_TIMEOUT_SECONDS = 60


class _ProgressListener(StreamingQueryListener):
    """Buffers each batch's progress report until it is consumed, since Spark retains only the last 100."""

    def __init__(self):
        self._reports: list[StreamingQueryProgress] = []
        self._ended_runs: set[str] = set()
        self._changed = Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        pass

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        # Idle queries also emit progress events without running a batch; skip those.
        if "addBatch" in event.progress.durationMs:
            with self._changed:
                self._reports.append(event.progress)

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            self._ended_runs.add(str(event.runId))
            self._changed.notify_all()

    def take(self, run_ids: set[str], stopped: bool) -> list[StreamingQueryProgress]:
        """Drain the buffer and return the reports for ``run_ids``. If ``stopped``, await termination events first."""
        with self._changed:
            if stopped and not self._changed.wait_for(
                lambda: run_ids <= self._ended_runs, _DELIVERY_TIMEOUT_SECONDS
            ):
                log.warning(
                    "Spark has not reported the end of every stream; their last batches may be missing."
                )
            reports, self._reports = self._reports, []
        return [report for report in reports if str(report.runId) in run_ids]


class HealthLog:
    """Joins Spark's progress reports with the stores' write log.

    Use it as a context manager and pass it to ``run`` as the ``watch`` callback.
    """

    def __init__(self, stores: Stores, flush_seconds: float = 60):
        self.table = stores.table("stream_health", from_arrow_schema(_SCHEMA))
        self._flush_seconds = flush_seconds
        self._flushed_at = time.monotonic()
        self._listener = _ProgressListener()
        self._incoming: SimpleQueue[WriteAttempt] = SimpleQueue()
        self._writes: dict[str, list[WriteAttempt]] = defaultdict(list)
        stores.on_write = self._incoming.put

    def __enter__(self) -> "HealthLog":
        self.table.spark.streams.addListener(self._listener)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.table.spark.streams.removeListener(self._listener)

    def __call__(self, queries: Sequence[StreamingQuery]) -> None:
        all_stopped = not any(query.isActive for query in queries)
        if (
            not all_stopped
            and time.monotonic() - self._flushed_at < self._flush_seconds
        ):
            return
        self._flushed_at = time.monotonic()
        reports = self._listener.take({query.runId for query in queries}, all_stopped)
        while not self._incoming.empty():
            write = self._incoming.get()
            self._writes[write.load_id].append(write)
        rows = [
            self._row(report.name, report.id, report.batchId)
            | _extract_progress_metrics(report)
            for report in reports
        ]
        if all_stopped:
            rows += self._unfinished(queries)
        if rows:
            metrics = self.table.spark.createDataFrame(
                pa.Table.from_pylist(rows, _SCHEMA)
            )
            self.table.append(metrics.coalesce(1), new_load_id())

    def _unfinished(self, queries: Sequence[StreamingQuery]) -> list[dict]:
        """Build rows for failed batches, which have write attempts but no progress report."""
        names = {query.id: query.name for query in queries}
        batches = [load_id.rpartition("_") for load_id in self._writes]
        return [
            self._row(names[query_id], query_id, int(epoch))
            for query_id, _, epoch in batches
            if query_id in names
        ]

    def _row(self, stream_name: str, query_id: object, batch_id: int) -> dict:
        writes = self._writes.pop(make_load_id(query_id, batch_id), [])
        row = {"stream": stream_name, "batch_id": batch_id, "completed": False}
        for store in (WAREHOUSE, LAKE):
            row[f"{store}_rows"] = sum(
                write.rows_written for write in writes if write.store == store
            )
            row[f"{store}_seconds"] = math.fsum(
                write.seconds for write in writes if write.store == store
            )
        return row | {"failed_writes": sum(write.failed for write in writes)}


def _extract_progress_metrics(report: StreamingQueryProgress) -> dict:
    """Extract batch metrics. The input rate is unknown for a run's first batch, which has no previous trigger."""
    has_input_rate = report.inputRowsPerSecond > 0 or not report.numInputRows
    return {
        "completed": True,
        "started_at": datetime.fromisoformat(report.timestamp),
        "input_rows": report.numInputRows,
        "input_rows_per_second": report.inputRowsPerSecond if has_input_rate else None,
        "processed_rows_per_second": report.processedRowsPerSecond,
        "batch_seconds": report.batchDuration / 1000,
        "state_rows": sum(state.numRowsTotal for state in report.stateOperators),
        "state_bytes": sum(state.memoryUsedBytes for state in report.stateOperators),
        "late_groups": sum(
            state.numRowsDroppedByWatermark for state in report.stateOperators
        ),
    }

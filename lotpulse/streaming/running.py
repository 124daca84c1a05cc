"""Streaming job lifecycle: await termination, log batch progress and restart on failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Iterable
from datetime import timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from lotpulse.functions.times import SECOND

StartedQueries = StreamingQuery | Iterable[StreamingQuery]

MAX_RESTARTS = 3
RETRY_DELAY = 5 * SECOND

_log = logging.getLogger(__name__)


def await_termination(queries: StartedQueries) -> None:
    """Wait for all of a job's queries to terminate. If one fails, stop the others and raise."""
    running = _as_query_list(queries)
    last_logged = dict.fromkeys(running, -1)
    try:
        while running:
            running = [query for query in running if not query.awaitTermination(1)]
            if _log.isEnabledFor(logging.INFO):
                last_logged = {
                    query: _log_batches(query, batch_id)
                    for query, batch_id in last_logged.items()
                }
    finally:
        for query in running:
            query.stop()


def run_with_restarts(
    start_job: Callable[[], StartedQueries],
    restarts: int = MAX_RESTARTS,
    pause: timedelta = RETRY_DELAY,
) -> None:
    """Run a job to completion, restarting it on failure up to `restarts` consecutive times.

    The failure count resets if the failed query completed a batch first, so only a job that makes
    no progress exhausts its restarts. The job resumes from its checkpoint, so no data is skipped
    or counted twice.
    """
    failures = 0
    while True:
        queries = []
        try:
            queries = _as_query_list(start_job())
            await_termination(queries)
            return
        except StreamingQueryException as exc:
            made_progress = any(
                _get_completed_batches(query) for query in queries if query.exception()
            )
            failures = 1 if made_progress else failures + 1
            if failures > restarts:
                raise
            cause, _, _ = str(exc).partition("=== Streaming Query ===")
            _log.warning("Restarting in %s after: %s", pause, cause)
            time.sleep(pause.total_seconds())


def _as_query_list(queries: StartedQueries) -> list[StreamingQuery]:
    return [queries] if isinstance(queries, StreamingQuery) else list(queries)


def _get_completed_batches(query: StreamingQuery) -> list[StreamingQueryProgress]:
    return [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]


def _log_batches(query: StreamingQuery, last_batch_id: int) -> int:
    """Log the batches completed after `last_batch_id` and return the last logged batch ID."""
    for progress in _get_completed_batches(query):
        if progress.batchId > last_batch_id:
            last_batch_id = progress.batchId
            _log.info(
                "Batch %d of %s: %d rows in %d ms, %d rows of state, %d behind the watermark",
                progress.batchId,
                progress.sink.description,
                progress.numInputRows,
                progress.batchDuration,
                sum(state.numRowsTotal for state in progress.stateOperators),
                sum(
                    state.numRowsDroppedByWatermark for state in progress.stateOperators
                ),
            )
    return last_batch_id

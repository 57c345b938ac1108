"""Streaming query monitoring: report health and stop all queries when one fails."""

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql.streaming import StreamingQuery

logger = logging.getLogger(__name__)

_POLL_SECONDS = 0.2


@dataclass(frozen=True)
class StreamHealth:
    """A streaming query's status, aggregated over the micro-batches in ``recentProgress``."""

    name: str
    active: bool
    batches: int
    last_data_time: str | None
    error: str | None


def get_stream_health(query: StreamingQuery) -> StreamHealth:
    """Return a health summary for an active or terminated query."""
    batches = [
        progress
        for progress in query.recentProgress
        if "addBatch" in progress.durationMs
    ]
    data_timestamps = [
        progress.timestamp for progress in batches if progress.numInputRows
    ]
    exception = query.exception()
    return StreamHealth(
        name=query.name,
        active=query.isActive,
        batches=len(batches),
        last_data_time=max(data_timestamps, default=None),
        error=str(exception) if exception else None,
    )


def log_health(query: StreamingQuery) -> None:
    """Log a query's health, as a warning if it has failed."""
    health = get_stream_health(query)
    logger.log(logging.WARNING if health.error else logging.INFO, "%s", health)


@contextmanager
def supervised() -> Iterator[list[StreamingQuery]]:
    """Yield a list for registering started queries, and stop them all on exit, even on error."""
    queries: list[StreamingQuery] = []
    try:
        yield queries
    finally:
        for query in queries:
            query.stop()


def keep_running(queries: Sequence[StreamingQuery], timeout_seconds: float) -> bool:
    """Return True after the timeout, or False as soon as a query stops. Raise if one has failed."""
    deadline = time.monotonic() + timeout_seconds
    while all(query.isActive for query in queries):
        if time.monotonic() >= deadline:
            return True
        time.sleep(_POLL_SECONDS)
    for query in queries:
        if exception := query.exception():
            raise exception
    return False

"""Running several streaming queries as one job and waiting for all of them."""

from __future__ import annotations

import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery


def await_all(queries: list[StreamingQuery], timeout: float | None = None) -> None:
    """Wait until every query has terminated; if one fails, stop the others and re-raise.

    ``awaitAnyTermination`` alone is not enough: with an available-now
    trigger it can return while another query is still running.
    """
    deadline = None if timeout is None else time.monotonic() + timeout
    pending = list(queries)
    try:
        while pending:
            for q in list(pending):
                if not q.isActive:
                    pending.remove(q)
                    q.awaitTermination()  # re-raises the query's failure, if any
            if pending:
                if deadline is not None and time.monotonic() > deadline:
                    raise TimeoutError("streaming queries did not finish in time")
                pending[0].awaitTermination(0.2)
    except BaseException:
        for q in queries:
            if q.isActive:
                q.stop()
        raise


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Have ``settings`` in force for the queries that are started within; they keep them."""
    before = {k: spark.conf.get(k, None) for k in settings}
    try:
        for k, v in settings.items():
            spark.conf.set(k, v)
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def stop_all(spark: SparkSession) -> None:
    for q in spark.streams.active:
        q.stop()

"""Republishing the report on a fixed period.

A ``rate`` stream with a processing-time trigger fires one micro-batch per period; its
``foreachBatch`` runs one refresh. Micro-batches of a query never overlap, so neither do
refreshes. A failed refresh is logged and leaves the table as it was; the next period still runs.
``RefreshGate`` ends the loop between two refreshes.
"""

from __future__ import annotations

import logging
import threading

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from loglake.plans.serving import refresh_report

log = logging.getLogger(__name__)

REFRESH_PERIOD = "10 seconds"


class RefreshGate:
    """Lets one refresh through at a time, and none once closed."""

    def __init__(self) -> None:
        self._running, self._closed = threading.Lock(), False

    def run(self, refresh) -> None:
        with self._running:
            if not self._closed:
                refresh()

    def close(self) -> None:
        """Wait for a running refresh to end; later ones do nothing."""
        with self._running:
            self._closed = True


def start_report_refresh_loop(
    spark: SparkSession,
    batch_view: str,
    speed_view: str,
    table: str,
    checkpoint: str,
    location: str | None = None,
    period: str = REFRESH_PERIOD,
    outcomes: list | None = None,
    gate: RefreshGate | None = None,
) -> StreamingQuery:
    """Start refreshing ``table`` from both views every ``period``.

    ``outcomes``, when given, receives (micro-batch id, succeeded) per refresh for monitoring.
    Close ``gate`` before stopping the query to be sure that no refresh is running.
    """
    gate = gate or RefreshGate()

    def refresh(batch_id: int) -> None:
        try:
            refresh_report(spark, batch_view, speed_view, table, location)
            ok = True
        except Exception:
            log.exception("report refresh %d failed; the table keeps its rows", batch_id)
            ok = False
        if outcomes is not None:
            outcomes.append((batch_id, ok))

    ticks = spark.readStream.format("rate").option("rowsPerSecond", 1).load()
    return (
        ticks.writeStream.foreachBatch(lambda _ticks, batch_id: gate.run(lambda: refresh(batch_id)))
        .option("checkpointLocation", checkpoint)
        .trigger(processingTime=period)
        .start()
    )

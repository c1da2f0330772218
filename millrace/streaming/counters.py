"""Live counters for a streaming query, for use in dashboards and logs."""

from __future__ import annotations

import logging
from collections.abc import Callable
from typing import NamedTuple

from millrace.functions.quoting import literal
from millrace.mapping import IndexSpec
from millrace.operators.frames import union_all
from millrace.runs import Run
from millrace.sinks.store import Store

log = logging.getLogger(__name__)


class CounterSnapshot(NamedTuple):
    """Running totals: four row counts by validation result and two document counts by bulk request outcome."""

    received: int = 0
    processed: int = 0
    invalid_json: int = 0
    invalid_schema: int = 0
    bulk_success: int = 0
    bulk_failures: int = 0


class LiveCounters:
    """In-memory totals, cheap to read from any thread via ``latest``. Pass :meth:`update` as ``after_write``.

    After each micro-batch, the totals are logged and passed to ``on_update``. They persist across restarts,
    and a replayed micro-batch is counted only once.
    """

    def __init__(
        self,
        store: Store,
        spec: IndexSpec,
        on_update: Callable[[CounterSnapshot], None] | None = None,
    ):
        self.latest = CounterSnapshot()
        self._store = store
        self._spec = spec
        self._report = on_update
        self._has_history = False

    def update(self, run: Run | None = None) -> None:
        """Add the counts from ``run``. On the first call, or without a run, reload the totals from the store."""
        layer, baseline = (
            (run.label(self._spec), self.latest)
            if run and self._has_history
            else (None, CounterSnapshot())
        )
        counts = union_all(
            table.read(layer)
            for table in (self._store.counters, self._store.delivery_counts)
        )
        index_counts = counts.where(f"index_name = {literal(self._spec.name)}")
        increments = index_counts.selectExpr(
            *(f"coalesce(sum({name}), 0)" for name in CounterSnapshot._fields)
        ).first()
        self.latest, self._has_history = (
            CounterSnapshot(*map(sum, zip(baseline, increments))),
            True,
        )
        log.info("%s: %s", self._spec.name, self.latest)
        if self._report:
            self._report(self.latest)

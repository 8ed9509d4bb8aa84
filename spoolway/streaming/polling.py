"""Schedule polls of live directories using a streaming query whose micro-batches act as timer ticks."""

from __future__ import annotations

import math
import threading
import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from spoolway.folders import Folder
from spoolway.streaming.steps import await_condition, start, create_tick_stream

_TICKS_PER_SLEEP = 20


class Poller(ABC):
    """Polls at least ``sleep_time`` seconds apart after ``init_delay``, and immediately when ``controls`` arrive."""

    def __init__(
        self,
        out: Folder,
        sleep_time: float,
        init_delay: float,
        controls: DataFrame | None = None,
    ):
        if not (sleep_time >= 0 and init_delay >= 0):
            raise ValueError("sleep_time and init_delay must not be negative")
        self._out = out
        self._sleep_time = sleep_time
        self._init_delay = init_delay
        self._orders = controls
        self._gate = threading.Lock()
        self._first_poll = self._next_poll = 0.0
        # Wall-clock times: the point up to which all changes have been seen, the point a caller is waiting for, and
        # the end of the last batch. A batch includes all control rows that arrived before the previous one ended.
        self._seen_until = self._wanted_until = self._last_batch_end = 0.0

    def start(self) -> StreamingQuery:
        self._first_poll = self._next_poll = time.monotonic() + self._init_delay
        stream = create_tick_stream(self._out.spark).selectExpr("true AS _is_tick")
        if self._orders is not None:
            stream = self._orders.unionByName(stream, allowMissingColumns=True)
        return start(stream, self._tick, self._out, self._sleep_time / _TICKS_PER_SLEEP)

    @contextmanager
    def running(self) -> Iterator[StreamingQuery]:
        """Run the query for the duration of a ``with`` block, then stop it between polls."""
        query = self.start()
        try:
            yield query
        finally:
            with self._gate:
                self._next_poll, self._wanted_until = math.inf, 0.0
            query.stop()

    @contextmanager
    def holding_still(self, query: StreamingQuery) -> Iterator[None]:
        """Pause polling during a ``with`` block so its changes are seen together, then trigger and await a poll."""
        with self._gate:
            yield
            self._wanted_until = changed_at = time.time()
        await_condition(query, lambda: self._seen_until > changed_at)

    def await_caught_up(self, query: StreamingQuery) -> None:
        """Block until all files and control rows written so far have been processed."""
        now = time.time()
        await_condition(query, lambda: self._seen_until > now)

    @abstractmethod
    def _poll(self, controls: DataFrame, step: str) -> float:
        """Poll once and return the time up to which directory changes have been seen."""

    @abstractmethod
    def _has_begun(self, step: str) -> bool: ...

    def _tick(self, batch: DataFrame, step: str) -> None:
        controls = batch.where("_is_tick IS NULL").drop("_is_tick")
        controls_cutoff = time.time() if self._orders is None else self._last_batch_end
        # An interrupted step must finish even if no poll is due. It reuses its saved listing, so it sees no new files.
        is_replay = self._has_begun(step)
        must_poll = is_replay or (self._orders is not None and not controls.isEmpty())
        is_due = (
            time.monotonic() >= self._next_poll
            or self._seen_until < self._wanted_until < controls_cutoff
        )
        if (must_poll or is_due) and self._gate.acquire(blocking=must_poll):
            try:
                time.sleep(max(self._first_poll - time.monotonic(), 0))
                if not is_replay:
                    self._next_poll = time.monotonic() + self._sleep_time
                poll_cutoff = self._poll(controls, step)
                if not is_replay:
                    self._seen_until = min(poll_cutoff, controls_cutoff)
            finally:
                self._gate.release()
        self._last_batch_end = time.time()

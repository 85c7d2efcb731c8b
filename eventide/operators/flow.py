"""A task's rows on their way through a bounded number of workers.

Workers take rows straight from the incoming Arrow batches and never wait for a
batch to be complete: while one row is slow, the others go on with the rows of
later batches, and finished rows leave in the order they finish.
"""

from __future__ import annotations

import sys
import threading
import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from itertools import islice
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Finished rows are handed on in groups of this size, or after this many seconds.
GROUP_ROWS, GROUP_SECONDS = 1000, 0.2
#: Workers pause while this many finished rows have not been handed on.
MOST_FINISHED = 20_000


class Row(NamedTuple):
    """One row of a batch, what its work needs, and when it was taken (epoch ms)."""

    batch: pa.RecordBatch
    index: int
    item: Any
    taken_ms: int


class Flow:
    """Apply ``work`` to all rows, at most ``workers`` at a time.

    ``read`` gives the items of a batch, one for each row.  With ``key``, a row
    whose key is being worked on waits for that result instead of asking again;
    the result is forgotten as soon as it is there.  Work that never waits goes
    faster when a worker takes a ``block`` of rows at once; ``key`` needs single rows.
    """

    def __init__(self, batches: Iterable[pa.RecordBatch], read: Callable[[pa.RecordBatch], Iterable], work: Callable,
                 workers: int, key: Callable[[Any], Any] | None = None, block: int = 1) -> None:
        if key is not None and block > 1:
            raise ValueError("rows that wait for each other are taken one at a time")
        self._rows, self._block = self._read(batches, read), block
        self._work, self._workers, self._key = work, workers, key
        self._input, self._index, self._changed = threading.Lock(), threading.Lock(), threading.Condition()
        self._under_way: dict[Any, list[Row]] = {}
        self._finished: deque = deque()
        self._running = workers
        self._stopped = False
        self._error: BaseException | None = None

    @staticmethod
    def _read(batches, read) -> Iterator[Row]:
        for batch in batches:
            for index, item in enumerate(read(batch)):
                yield Row(batch, index, item, int(time.time() * 1000))

    def _take(self) -> list[Row]:
        """The next rows that need work of their own; none at the end."""
        while not self._stopped:
            if len(self._finished) >= MOST_FINISHED:
                with self._changed:
                    self._changed.wait(GROUP_SECONDS)
                continue
            with self._input:
                rows = list(islice(self._rows, self._block))
            if not rows or self._key is None:
                return rows
            row, = rows
            key = self._key(row.item)
            with self._index:
                waiting = self._under_way.get(key)
                if waiting is None:
                    self._under_way[key] = []
                    return rows
                waiting.append(row._replace(taken_ms=int(time.time() * 1000)))
        return []

    def _go(self) -> None:
        try:
            while rows := self._take():
                done = [(row, self._work(row.item), False) for row in rows]
                self._finished.extend(done)
                if self._key is not None:
                    row, result, _ = done[0]
                    with self._index:
                        waiting = self._under_way.pop(self._key(row.item))
                    self._finished.extend((other, result, True) for other in waiting)
                if len(self._finished) >= GROUP_ROWS:
                    with self._changed:
                        self._changed.notify_all()
        except BaseException as error:
            self._error, self._stopped = error, True
        finally:
            with self._changed:
                self._running -= 1
                self._changed.notify_all()

    def results(self) -> Iterator[list[tuple[Row, Any, bool]]]:
        """Groups of finished rows: (row, result, whether it waited for another row's result)."""
        with ThreadPoolExecutor(self._workers) as pool:
            for _ in range(self._workers):
                pool.submit(self._go)
            try:
                while True:
                    with self._changed:
                        if self._running and len(self._finished) < GROUP_ROWS:
                            self._changed.wait(GROUP_SECONDS)
                        over = not self._running
                    if self._error is not None:
                        raise self._error
                    group = [self._finished.popleft() for _ in range(len(self._finished))]
                    if group:
                        yield group
                    if over:
                        return
            finally:
                self._stopped = True


def by_batch(group: list[tuple[Row, Any, bool]]) -> Iterator[tuple[pa.RecordBatch, list[tuple[Row, Any, bool]]]]:
    """A group's rows beside the columns they came with, one batch of origin after the other."""
    origins: dict[int, list] = {}
    for entry in group:
        origins.setdefault(id(entry[0].batch), []).append(entry)
    for entries in origins.values():
        yield entries[0][0].batch.take(pa.array([e[0].index for e in entries])), entries

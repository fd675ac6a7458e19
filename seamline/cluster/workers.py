"""Helpers for code that runs in an executor's Python workers."""

from collections.abc import Iterable, Iterator
from typing import TypeVar

import pyarrow as pa

Result = TypeVar("Result", pa.Array, pa.RecordBatch)

MAX_BUFFER_BYTES = 128 << 20


def buffer_results(results: Iterable[Result]) -> Iterator[Result]:
    """Buffer a task's results, flushing when its input is exhausted or the buffer exceeds ``MAX_BUFFER_BYTES``.

    The executor and Python worker share one TCP connection. If each writes faster than the other reads, the socket
    buffers fill in both directions, which deadlocks the connection on some kernels.
    """
    buffer, buffered_bytes = [], 0
    for result in results:
        buffer.append(result)
        buffered_bytes += result.nbytes
        if buffered_bytes > MAX_BUFFER_BYTES:
            yield from buffer
            buffer, buffered_bytes = [], 0
    yield from buffer

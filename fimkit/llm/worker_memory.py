"""Hand memory back to the system when a Python worker has finished a piece of work.

Spark keeps Python workers for later tasks. What the C allocator and Arrow's
pool hold on to after one operator would otherwise add to what the next needs.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import wraps

import pyarrow as pa

from fimkit.llm.words import forget_powers


def release() -> None:
    """Return unused memory of Arrow and of the C library, where that can (glibc)."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim is not None:
        trim(0)


def tidy_batches(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]):
    """``run``, a function for ``mapInArrow``, with memory handed back at the end of the task.

    Before it begins, tables that an earlier operator left in the worker go too.
    """

    @wraps(run)
    def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget_powers()
        release()
        yield from run(batches)
        release()

    return tidied


def released(result: pa.Table) -> pa.Table:
    """``result``, once the memory that its making took is handed back."""
    release()
    return result


@contextmanager
def without_cycle_search() -> Iterator[None]:
    """Pause Python's search for reference cycles, for work that makes many small lists and no cycles."""
    before = gc.isenabled()
    gc.disable()
    try:
        yield
    finally:
        if before:
            gc.enable()

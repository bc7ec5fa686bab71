"""Token ids of recurring pieces of text, in bounded memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain, islice

import pyarrow as pa


class Remembered:
    """Encodes lists of pieces and keeps the results of about ``most`` distinct ones; the older half goes when there are more.

    ``encode`` returns the ids of each of the given pieces as bytes.
    """

    def __init__(self, encode: Callable[[list[str]], list[bytes]], most: int):
        self.encode, self.most = encode, most
        self.known: dict[str, bytes] = {}

    def __call__(self, lists: list[list[str]]) -> list[bytes]:
        if len(self.known) > self.most:
            self.known = dict(islice(self.known.items(), len(self.known) // 2, None))
        new = list(set(chain.from_iterable(lists)).difference(self.known))
        self.known.update(zip(new, self.encode(new), strict=True))
        ids = self.known.__getitem__
        return [b"".join(map(ids, one)) for one in lists]

    def forget(self) -> None:
        """Drop everything that is remembered."""
        self.known = {}


def slices(batches: Iterator[pa.RecordBatch], rows: int = 500) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds what a task holds at a time."""
    return (batch.slice(at, rows) for batch in batches for at in range(0, batch.num_rows, rows))

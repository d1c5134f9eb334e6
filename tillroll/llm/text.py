"""Word splitting and batching shared by the text operators."""

from __future__ import annotations

import string
from collections.abc import Iterator

import pyarrow as pa

_LOWER = bytes.maketrans(string.ascii_uppercase.encode(), string.ascii_lowercase.encode())


def lower_words(text: bytes | None) -> list[bytes]:
    """Words of a UTF-8 text with A-Z lower-cased, split at ASCII white space (null: none)."""
    return text.translate(_LOWER).split() if text else []


def slices(batches: Iterator[pa.RecordBatch], column: str,
           limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that ``column`` holds about ``limit`` bytes in each part.

    A single longer value makes a part of its own, so memory follows the
    longest text and not the number of rows in a batch.
    """
    for batch in batches:
        sizes = [len(value or b"") for value in batch.column(column).to_pylist()] \
            if batch.column(column).nbytes > limit else []
        start = used = 0
        for row, size in enumerate(sizes):
            if used and used + size > limit:
                yield batch.slice(start, row - start)
                start, used = row, 0
            used += size
        if start < batch.num_rows:
            yield batch.slice(start)

"""Small helpers for functions that work through Arrow batches of texts."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are worked through together; a longer text stands alone.
GROUP_BYTES = 1 << 18


def text_groups(column: pa.Array, most: int = GROUP_BYTES) -> Iterator[tuple[int, list[str]]]:
    """(position of the first, texts) of consecutive rows that hold at most ``most`` bytes together. Null is ''.

    Only one group at a time exists as Python strings, so memory does not follow the size of the batch.
    """
    sizes = pc.fill_null(pc.binary_length(column), 0).to_pylist()
    start, size = 0, 0
    for at, own in enumerate([*sizes, most + 1]):
        if at > start and size + own > most:
            yield start, [x or "" for x in column.slice(start, at - start).to_pylist()]
            start, size = at, 0
        size += own

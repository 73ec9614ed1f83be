"""Helpers for splitting Arrow batches into chunks that a task can process with bounded memory."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BatchIterator = Iterator[pa.RecordBatch]


def iter_slices(total: int, size: int) -> Iterator[slice]:
    """Yield slices of at most `size` items that cover `total` items. A `size` below 1 is treated as 1."""
    size = max(size, 1)
    return (slice(start, start + size) for start in range(0, total, size))


def iter_text_slices(texts: pa.Array, slice_bytes: int) -> Iterator[pa.Array]:
    """Yield consecutive slices of about `slice_bytes` each, without splitting any individual text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    boundaries = np.flatnonzero(np.diff(sizes.cumsum() // slice_bytes)) + 1
    return (texts[start:stop] for start, stop in pairwise([0, *boundaries, len(texts)]))


def rebatch_by_key(batches: BatchIterator, key: str) -> BatchIterator:
    """Rebatch input sorted by the integer column `key` so that no key spans two batches."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = batch[key].to_numpy()
        last_key_start = keys.searchsorted(keys[-1])
        if last_key_start or (buffered and buffered[-1][key][-1].as_py() != keys[0]):
            yield pa.concat_batches([*buffered, batch[:last_key_start]])
            buffered = []
        buffered.append(batch[last_key_start:])
    if buffered:
        yield pa.concat_batches(buffered)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])

"""Arrow batches in pieces small enough for a Python worker."""

from __future__ import annotations


def batch_slices(batch, column: int = 0, most_bytes: int = 4 << 20):
    """Cut an Arrow batch into runs of rows whose ``column`` holds about ``most_bytes``, one row at least.

    Keeps a Python worker's memory to a small multiple of that or of the longest row.
    """
    import numpy as np
    import pyarrow.compute as pc

    if not batch.num_rows:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False))
    first = 0
    while first < batch.num_rows:
        before = ends[first - 1] if first else 0
        last = max(int(np.searchsorted(ends, before + most_bytes, side="right")), first + 1)
        yield batch.slice(first, last - first)
        first = last

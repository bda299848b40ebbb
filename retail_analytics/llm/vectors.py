"""Arrow columns of vectors as integer matrices."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Integers reach up to this size, so that sums of products fit 64 bits.
MOST = 1 << 26


def integer_vectors(column: pa.Array, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which rows hold a usable vector, and ``floor(scale * x)`` of their components.

    A vector is not usable if it is null or holds a null, a non-finite or a
    huge component (``scale * x`` of 2**26 or more in size).  Short vectors end
    in zeros.
    """
    n = len(column)
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False) * scale
    row = np.repeat(np.arange(n), lengths)
    place = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    fits = np.abs(values) < MOST
    good = column.is_valid().to_numpy(zero_copy_only=False) & (np.bincount(row[~fits], minlength=n) == 0)
    out = np.zeros((n, int(lengths.max(initial=1))), np.int64)
    out[row[fits], place[fits]] = np.floor(values[fits])
    return good, out[good]

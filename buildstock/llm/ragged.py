"""Lists of different lengths laid end to end in one array."""

from __future__ import annotations

import numpy as np


def starts(lengths: np.ndarray) -> np.ndarray:
    """Start of each list, and the end of the last one."""
    out = np.zeros(len(lengths) + 1, dtype=np.int64)
    np.cumsum(lengths, out=out[1:])
    return out


def gather(values: np.ndarray, begin: np.ndarray, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The lists numbered ``chosen``, end to end, and where each starts.
    List i of ``values`` lies between ``begin[i]`` and ``begin[i + 1]``."""
    lengths = begin[chosen + 1] - begin[chosen]
    at = starts(lengths)
    index = np.arange(at[-1])
    index += np.repeat(begin[chosen] - at[:-1], lengths)
    return values[index], at

"""Spill immutable arrays to files that tasks can memory-map.

Spark copies all cached data to the Python worker on every pass, whereas memory-mapped files are
read directly from the OS page cache. This requires a directory mounted on every executor.
"""

from __future__ import annotations

import mmap
import os
import uuid

import numpy as np

type Parked = np.ndarray | tuple[str, str, tuple[int, ...]]


def spill_array(array: np.ndarray, spill_dir: str | None) -> Parked:
    """Write the array to a new file and return its path, dtype and shape.

    Returns the array itself if it is empty or `spill_dir` is None. Files are never overwritten,
    so a retried task does not affect readers of its earlier output.
    """
    if spill_dir is None or not array.size:
        return array
    os.makedirs(spill_dir, exist_ok=True)
    path = f"{spill_dir}/{uuid.uuid4().hex}"
    array.tofile(path)
    return path, array.dtype.str, array.shape


def load_spilled_array(spilled: Parked) -> np.ndarray:
    """Memory-map the result of `spill_array` read-only, or return it if it is already an array."""
    if isinstance(spilled, np.ndarray):
        return spilled
    path, dtype, shape = spilled
    with open(path, "rb") as file:
        return np.ndarray(
            shape, dtype, mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        )

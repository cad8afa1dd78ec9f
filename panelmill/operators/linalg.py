"""Driver-side dense algebra on coefficient-sized matrices.

Inverting a matrix of a hundred terms with several BLAS threads can stall in a
process that also talks to Spark's JVM, and gains nothing. So the functions here run
on one thread and give the process its own setting back afterwards.
"""

from __future__ import annotations

import ctypes
import functools
import glob
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import numpy as np


@functools.cache
def _thread_setting() -> tuple[Callable, Callable] | None:
    """Functions that read and set the number of threads of numpy's BLAS library."""
    folder = os.path.join(os.path.dirname(os.path.dirname(np.__file__)), "numpy.libs")
    for path in glob.glob(os.path.join(folder, "*openblas*")):
        library = ctypes.CDLL(path)
        for prefix, suffix in (("scipy_", "64_"), ("", "64_"), ("", "")):
            name = f"{prefix}openblas_{{}}_num_threads{suffix}"
            if hasattr(library, name.format("set")):
                return getattr(library, name.format("get")), getattr(library, name.format("set"))
    return None


@contextmanager
def one_thread() -> Iterator[None]:
    """Run BLAS on one thread within the block or decorated function."""
    setting = _thread_setting()
    if setting is None:
        yield
        return
    read, change = setting
    before = read()
    change(1)
    try:
        yield
    finally:
        change(before)


@one_thread()
def solve(h: np.ndarray, g: np.ndarray) -> np.ndarray:
    """Solve h x = g; least squares when h is singular; NaN for bad input."""
    if not (np.all(np.isfinite(h)) and np.all(np.isfinite(g))):
        return np.full(len(g), np.nan)
    try:
        return np.linalg.solve(h, g)
    except np.linalg.LinAlgError:
        return np.linalg.lstsq(h, g, rcond=None)[0]


@one_thread()
def inverse_diag(h: np.ndarray) -> np.ndarray:
    """Diagonal of h^-1 (NaN where not positive or h is singular)."""
    if not np.all(np.isfinite(h)):
        return np.full(h.shape[0], np.nan)
    try:
        inv = np.linalg.inv(h)
    except np.linalg.LinAlgError:
        return np.full(h.shape[0], np.nan)
    d = np.diag(inv)
    return np.where(d > 0, d, np.nan)


@one_thread()
def pinv_rank(a: np.ndarray) -> tuple[np.ndarray, int]:
    """Pseudo-inverse and rank of a symmetric matrix."""
    return np.linalg.pinv(a, hermitian=True), int(np.linalg.matrix_rank(a, hermitian=True))

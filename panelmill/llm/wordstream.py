"""Words of many texts at once, as numpy arrays.

A word is a maximal run of bytes other than space and the control characters
tab to carriage return. Texts are handled in blocks of bounded size, so the
arrays stay small whatever the batch holds; a text longer than a block makes a
block of its own. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 21
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
_EMPTY, _SPACE = pa.scalar("", pa.large_string()), pa.scalar(" ", pa.large_string())
_random = np.random.default_rng(20240229)
_BYTE_VALUE = _random.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 2**64)
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; a bijection."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base and of its inverse modulo 2**64."""
    if len(_powers["up"]) < n:
        size = max(n, BLOCK_BYTES + 1024)
        for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[name] = np.multiply.accumulate(steps)
    return _powers["up"], _powers["down"]


@dataclass
class WordBlock:
    """Words of consecutive texts ``first_row`` to ``first_row + n_rows - 1``.

    ``data`` holds the texts' bytes, each text followed by one space.
    ``bounds[i]:bounds[i + 1]`` are the words of the block's i-th text.
    """

    first_row: int
    n_rows: int
    data: np.ndarray
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray
    text_bounds: np.ndarray

    def names(self) -> np.ndarray:
        """A 64-bit hash per word that depends on the word's bytes alone."""
        up, down = _power_table(len(self.data) + 1)
        sums = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_VALUE[self.data] * up[: len(self.data)], out=sums[1:])
        return mix((sums[self.end] - sums[self.start]) * down[self.start])

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(self.n_rows), np.diff(self.bounds))


def word_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[WordBlock]:
    """Cut a string array into blocks of words."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64) + 1
    upto = np.concatenate([[0], np.cumsum(sizes)])
    row = 0
    while row < len(texts):
        stop = max(row + 1, int(np.searchsorted(upto, upto[row] + block_bytes, side="right")) - 1)
        part = pc.fill_null(texts.slice(row, stop - row).cast(pa.large_string()), "")
        spaced = pc.binary_join_element_wise(part, _EMPTY, _SPACE)
        offsets = np.frombuffer(spaced.buffers()[1], np.int64)[spaced.offset : spaced.offset + len(spaced) + 1]
        data = np.frombuffer(spaced.buffers()[2], np.uint8)[offsets[0] : offsets[-1]]
        offsets = offsets - offsets[0]
        space = _IS_SPACE[data]
        edge = np.flatnonzero(space[1:] != space[:-1]) + 1
        if len(space) and not space[0]:
            edge = np.concatenate([[0], edge])
        start, end = edge[0::2], edge[1::2]
        yield WordBlock(row, stop - row, data, start, end, np.searchsorted(start, offsets), offsets)
        row = stop


def window_names(names: np.ndarray, width: int) -> np.ndarray:
    """A hash for each run of ``width`` consecutive words, by its first word."""
    n = len(names) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    factor = 1
    for k in range(width):
        factor = factor * _BASE % 2**64
        total += names[k : k + n] * np.uint64(factor)
    return mix(total)

"""Words of many texts at once, as positions and hashes in one array of bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a task holds as arrays at once; a longer text is held alone.
CHUNK_BYTES = 2 << 20

_BASE = 0x9E3779B97F4A7C15
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
#: Gaps between runs of letters, digits and bytes beyond ASCII, for words whatever punctuation clings to them.
MARKS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def text_chunks(batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The rows of ``batches`` in slices of about ``size`` bytes of text."""
    for batch in batches:
        ends = np.cumsum(pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False))
        cuts = np.flatnonzero(np.diff(ends // size, prepend=0)) + 1 if len(ends) else []
        for a, b in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            if b > a:
                yield batch.slice(a, b - a)


def text_bytes(texts: pa.Array) -> list[bytes]:
    """Every text as UTF-8; null as empty."""
    return [t or b"" for t in texts.cast(pa.binary()).to_pylist()]


def mixed(h: np.ndarray) -> np.ndarray:
    """``h`` with all bits depending on all others."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def hash_sums(data: np.ndarray) -> np.ndarray:
    """Running sums from which the hash of any range of ``data`` follows."""
    n = len(data)
    if len(_powers[0]) <= n:
        for k, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
            # Room for the next texts too, but short texts alone don't need a whole chunk's.
            factors = np.full(max(n + 1, min(4 * n, CHUNK_BYTES * 3 // 2)), base, np.uint64)
            factors[0] = 1
            _powers[k] = np.cumprod(factors)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(_CODES[data] * _powers[0][:n], out=sums[1:])
    return sums


def range_hashes(sums: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte ranges; equal ranges have equal hashes, wherever they stand."""
    return mixed((sums[end] - sums[start]) * _powers[1][start] + (end - start).astype(np.uint64))


class Words(NamedTuple):
    """Words in order of appearance; ``first[d]`` to ``first[d + 1]`` are those of text ``d``."""

    hash: np.ndarray
    first: np.ndarray
    data: np.ndarray
    sums: np.ndarray
    start: np.ndarray
    end: np.ndarray


def split_words(texts: list[bytes], lower: bool = True, gaps: np.ndarray = SPACE) -> Words:
    """The words between ``gaps`` (white space), A-Z lower-cased if ``lower``."""
    data = np.frombuffer(b"\n".join([b"", *texts, b""]), np.uint8)
    if lower:
        data = _LOWER[data]
    gap = gaps[data]
    start, end = np.flatnonzero(gap[:-1] & ~gap[1:]) + 1, np.flatnonzero(~gap[:-1] & gap[1:]) + 1
    starts = np.cumsum([1, *[len(t) + 1 for t in texts]])
    sums = hash_sums(data)
    return Words(range_hashes(sums, start, end), np.searchsorted(start, starts), data, sums, start, end)

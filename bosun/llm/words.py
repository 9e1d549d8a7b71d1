"""Words and their fingerprints, shared by the text operators.

A word is a run of bytes without ASCII white space (0x20, 0x09-0x0D), which is
how `bytes.split` cuts. Word and window fingerprints are 64-bit: windows are
compared by fingerprint, so two different windows are taken for equal with a
chance of about 2^-64 per compared pair.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

BASE = 0xD1342543DE82EF95  # odd, so that its powers can be inverted modulo 2^64
INVERSE = pow(BASE, -1, 1 << 64)
_powers = {BASE: np.ones(1, np.uint64), INVERSE: np.ones(1, np.uint64)}


def powers(base: int, n: int) -> np.ndarray:
    """base^0 .. base^(n-1) modulo 2^64, kept for the next call."""
    if len(_powers[base]) < n:
        steps = np.full(max(n, 4096), base, np.uint64)
        steps[0] = 1
        _powers[base] = np.cumprod(steps, dtype=np.uint64)
    return _powers[base][:n]


def word_hashes(words: list[bytes]) -> np.ndarray:
    """64-bit fingerprint of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread fingerprints evenly over all 64 bits."""
    h = h ^ (h >> np.uint64(32))
    h = h * np.uint64(0x9E3779B97F4A7C15)
    return h ^ (h >> np.uint64(29))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Fingerprint of every window of `size` consecutive words; empty if there are fewer."""
    n = len(hashes)
    if n < size:
        return np.zeros(0, np.uint64)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers(BASE, n), dtype=np.uint64)))
    return mixed((sums[size:] - sums[:-size]) * powers(INVERSE, n - size + 1))


def covered(starts: np.ndarray, size: int, n: int) -> np.ndarray:
    """Which of n words lie in a window of `size` words that begins at one of `starts`."""
    steps = np.zeros(n + 1, np.int64)
    np.add.at(steps, starts, 1)
    np.add.at(steps, np.minimum(starts + size, n), -1)
    return np.cumsum(steps[:n]) > 0


def slices(batches: Iterable[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """Arrow batches cut to about `size` bytes, so that memory stays bounded."""
    for batch in batches:
        step = max(1, int(batch.num_rows * size / max(batch.nbytes, 1)))
        for i in range(0, batch.num_rows, step):
            yield batch.slice(i, step)


def rows(batches: Iterable[pa.RecordBatch], size: int = 4 << 20) -> Iterator[list[dict]]:
    """The rows of Arrow batches in lists of about `size` bytes."""
    return (some.to_pylist() for some in slices(batches, size))


def remainder(doc_id: Column, divisor: int) -> Column:
    """crc32 of the id as text, modulo `divisor`: a fixed, even split of the documents."""
    return F.crc32(doc_id.cast("string").cast("binary")) % divisor

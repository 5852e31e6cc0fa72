"""Whole texts as flat byte arrays, for work on many texts at once.

The text operators run inside Arrow UDFs. A batch of texts is cut into blocks
of a few megabytes; within a block all texts lie in one byte array, so words,
lines and n-grams of every text are found and hashed by a handful of array
operations instead of a Python loop over words. Memory is bounded by the block
size, or by the longest single text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

BLOCK_BYTES = 500_000
BLOCK_TEXTS = 512

BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_SIZE = "4m"

_U = np.uint64
_BASE = 0x9E3779B97F4A7C55
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20_240_229).integers(1, 1 << 63, 256, dtype=np.uint64)

#: Words are runs of anything but space, tab, line feed, vertical tab, form feed and return.
SPACE = np.zeros(256, bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def bound_batches(spark: SparkSession) -> None:
    """Have Spark send texts to Python in batches of a few megabytes instead of
    ten thousand rows, however long the texts. A limit that the session has set stays."""
    if BATCH_SETTING not in spark.conf.getAll:
        spark.conf.set(BATCH_SETTING, BATCH_SIZE)


def mix(h: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit values that spreads every bit."""
    h = (h ^ (h >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> _U(27))) * _U(0x94D049BB133111EB)
    return h ^ (h >> _U(31))


class _Powers:
    """Powers of the hash base and of its inverse, grown when a longer block comes."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            for name, base in (("up", _BASE), ("down", _BASE_INVERSE)):
                steps = np.full(n, base, np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up, self.down


_POWERS = _Powers()


class TextBlock:
    """Some texts in one byte array: text ``i`` is ``data[bounds[i]:bounds[i + 1]]``."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray) -> None:
        self.data = data
        self.bounds = bounds
        self.size = len(bounds) - 1
        self._sums: np.ndarray | None = None
        self._words: tuple[np.ndarray, np.ndarray, np.ndarray] | None = None

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """The text that each byte position lies in."""
        return np.searchsorted(self.bounds, positions, "right") - 1

    def count(self, flags: np.ndarray) -> np.ndarray:
        """How many bytes of each text are flagged."""
        return span_sums(flags, self.bounds)

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start and end byte of every word, and the first word of each text
        (one more entry than texts)."""
        if self._words is None:
            filled = ~SPACE[self.data]
            before = np.empty(len(filled) + 1, bool)
            before[0] = before[-1] = False
            before[1:] = filled
            inner = self.bounds[self.bounds < len(filled)]
            starts_here = filled & ~before[:-1]
            starts_here[inner] = filled[inner]
            starts = np.flatnonzero(starts_here)
            ends_here = np.empty(len(filled) + 1, bool)
            ends_here[0] = False
            ends_here[1:] = filled
            ends_here[1:-1] &= ~filled[1:]
            cuts = self.bounds[self.bounds > 0]
            ends_here[cuts] = filled[cuts - 1]
            self._words = starts, np.flatnonzero(ends_here), np.searchsorted(starts, self.bounds)
        return self._words

    def hashes(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """64-bit hashes of byte spans; equal bytes have equal hashes in every block."""
        up, down = _POWERS.get(len(self.data) + 1)
        if self._sums is None:
            self._sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum(_BYTE_CODES[self.data] * up[: len(self.data)], out=self._sums[1:])
        return mix((self._sums[ends] - self._sums[starts]) * down[starts])

    def word_hashes(self) -> np.ndarray:
        starts, ends, _ = self.words()
        return self.hashes(starts, ends)


def span_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum of ``values`` between consecutive bounds, empty spans included."""
    sums = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=sums[1:])
    return np.diff(sums[bounds])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES, block_texts: int = BLOCK_TEXTS) -> Iterator[TextBlock]:
    """The texts of an Arrow array (NULL reads as empty), in order, in blocks
    of at most ``block_bytes`` and ``block_texts``, or of one longer text."""
    texts = texts.cast(pa.large_string())
    if texts.null_count:
        texts = texts.fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    chars = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(bounds, bounds[first] + block_bytes, "right")) - 1
        last = min(max(last, first + 1), first + block_texts, len(texts))
        yield TextBlock(chars[bounds[first] : bounds[last]], bounds[first : last + 1] - bounds[first])
        first = last


def window_hashes(hashes: np.ndarray, firsts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``width`` items that stays within one text.

    ``firsts`` holds the first item of each text. Returns the hashes and the
    index of each run's first item.
    """
    n = len(hashes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    out = hashes[:n].copy()
    for j in range(1, width):
        out = out * _U(_BASE) + hashes[j : j + n]
    ends = np.repeat(firsts[1:], np.diff(firsts))[:n]
    at = np.flatnonzero(np.arange(width, n + width) <= ends)
    return mix(out[at]), at


def repeated(hashes: np.ndarray, owners: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which items occur twice or more with the same owner, and which of them
    are later copies (the first one is not)."""
    keys = mix(hashes ^ mix(owners.astype(np.uint64) + _U(1)))
    order = np.argsort(keys, kind="stable")
    same = keys[order[1:]] == keys[order[:-1]]
    again = np.zeros(len(keys), bool)
    later = np.zeros(len(keys), bool)
    later[order[1:]] = same
    again[order[1:]] = same
    again[order[:-1]] |= same
    return again, later


def struct_array(columns: dict[str, np.ndarray | pa.Array]) -> pa.StructArray:
    """A struct column of the given fields, as an Arrow UDF returns it."""
    arrays = [c if isinstance(c, pa.Array) else pa.array(c) for c in columns.values()]
    return pa.StructArray.from_arrays(arrays, names=list(columns))

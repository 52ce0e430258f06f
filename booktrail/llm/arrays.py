"""Whole batches of texts as numpy arrays: words, shingles and substring hashes.

Tasks receive documents as Arrow columns. The functions here work on the
column's UTF-8 bytes directly, many documents at a time, so no Python string is
made per word. Work is cut into blocks of bounded size; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 19
_BASE = 0x9E3779B97F4A7C15 | 1
_WORD_BASE = 0xD1B54A32D192ED03
_INVERSE = {b: pow(b, -1, 1 << 64) for b in (_BASE, _WORD_BASE)}
_POWERS: dict[int, np.ndarray] = {}

# One random 64-bit value for each byte value; equal in every process.
BYTE_VALUES = np.random.default_rng(20240101).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256)
_LOWER[65:91] += 32
LOWER_VALUES = BYTE_VALUES[_LOWER]

IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _powers(base: int, n: int) -> np.ndarray:
    have = _POWERS.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        with np.errstate(over="ignore"):
            np.multiply.accumulate(have, out=have)
        _POWERS[base] = have
    return have[:n]


class Hasher:
    """Hashes of any ranges [start, end) of a sequence of 64-bit values.

    Equal runs of values have equal hashes wherever they stand.
    """

    def __init__(self, values: np.ndarray, base: int = _BASE):
        self.base = base
        self.sums = np.zeros(len(values) + 1, dtype=np.uint64)
        np.cumsum(values * _powers(base, len(values)), out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        back = _powers(_INVERSE[self.base], len(self.sums))
        return mix((self.sums[end] - self.sums[start]) * back[start])


class Block:
    """Some whole texts laid end to end: `data`, and text i at data[at[i]:at[i + 1]].

    `first` is the position of the block's first text in its batch.
    """

    def __init__(self, data: np.ndarray, at: np.ndarray, first: int):
        self.data, self.at, self.first = data, at, first

    def __len__(self) -> int:
        return len(self.at) - 1

    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Starts and ends of the words, and where each text's words begin among them."""
        inside = ~IS_SPACE[self.data]
        before = np.zeros(len(inside) + 1, dtype=bool)
        before[1:] = inside
        edge = self.at[:-1][np.diff(self.at) > 0]
        before[edge] = False
        starts = np.flatnonzero(inside & ~before[:-1])
        after = np.zeros(len(inside) + 1, dtype=bool)
        after[:-1] = inside
        after[edge] = False
        ends = np.flatnonzero(inside & ~after[1:]) + 1
        return starts, ends, np.searchsorted(starts, self.at)

    def code_point_counts(self) -> np.ndarray:
        """Running count of code points: entry i counts those that begin before byte i."""
        out = np.zeros(len(self.data) + 1, dtype=np.int64)
        np.cumsum((self.data & 0xC0) != 0x80, out=out[1:])
        return out


def blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[Block]:
    """Cut a string column into blocks of whole texts; a null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset:column.offset + n + 1]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    first = 0
    while first < n:
        last = int(np.searchsorted(at, at[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), n)
        yield Block(data[at[first]:at[last]], at[first:last + 1] - at[first], first)
        first = last
    # Arrow keeps freed memory for itself, and a task shares its executor's with others
    del column, offsets, data
    pa.default_memory_pool().release_unused()


def word_shingles(block: Block, width: int = 5, lower: bool = True) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's set of `width`-word shingles, as 64-bit hashes.

    Returns the hashes (sorted and distinct within a text), where each text's
    set begins among them, and each text's number of words. A text with fewer
    words has one shingle, its whole sequence; a text without words has none.
    """
    starts, ends, word_at = block.words()
    hashes = Hasher(LOWER_VALUES[block.data] if lower else BYTE_VALUES[block.data])(starts, ends)
    run = Hasher(hashes, _WORD_BASE)
    n_words = np.diff(word_at)
    n = np.where(n_words > 0, np.maximum(n_words - width + 1, 1), 0)
    text = np.repeat(np.arange(len(block)), n)
    start = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n) + word_at[text]
    values = run(start, np.minimum(start + width, word_at[text + 1]))
    out, sizes = [], np.zeros(len(block), dtype=np.int64)
    begin = np.concatenate([[0], np.cumsum(n)])
    for i in np.flatnonzero(n):
        own = np.unique(values[begin[i]:begin[i + 1]])
        sizes[i] = len(own)
        out.append(own)
    return (np.concatenate(out) if out else np.zeros(0, np.uint64)), np.concatenate([[0], np.cumsum(sizes)]), n_words

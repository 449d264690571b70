"""Word hashing over whole Arrow text columns.

The functions here turn a text column into flat NumPy arrays of 64-bit word
hashes without a Python loop over words.  Only ASCII bytes separate words, so
working on UTF-8 bytes gives the same words as a regular expression over
characters.  Null and empty texts have no words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_ALL = np.arange(256)
#: Everything but ASCII white space.
NON_SPACE = ~np.isin(_ALL, [0x20, *range(0x09, 0x0E)])
#: ASCII letters and digits, and every non-ASCII character.
ALPHANUMERIC = (_ALL >= 0x80) | np.isin(_ALL, list(b"0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))
#: ASCII letters and every non-ASCII character.
LETTERS = (_ALL >= 0x80) | np.isin(_ALL, list(b"abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"))

_LOWER = _ALL.astype(np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64)
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; grows as longer texts arrive."""
    table = _powers.get(base)
    if table is None or len(table) < n:
        factors = np.full(max(n, BLOCK_BYTES), base, np.uint64)
        factors[0] = 1
        table = _powers[base] = np.multiply.accumulate(factors)
    return table[:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values, so that any of them can pick a bucket."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of consecutive texts: those of text i are ``offsets[i]:offsets[i + 1]``."""

    hashes: np.ndarray
    offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    data: np.ndarray  # lower-cased bytes of all texts; text i starts at texts[i]
    texts: np.ndarray
    sums: np.ndarray

    def prefixes(self, size: int) -> np.ndarray:
        """A hash of each word's first ``size`` bytes; 0 for shorter words."""
        long = self.ends - self.starts >= size
        starts = self.starts[long]
        found = np.zeros(len(self.starts), np.uint64)
        before = np.where(starts > 0, self.sums[starts - 1], np.uint64(0))
        found[long] = mix((self.sums[starts + size - 1] - before) * _power_table(_INVERSE, len(self.data))[starts] + np.uint64(size))
        return found

    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), np.diff(self.offsets))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offsets of its texts in them."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(at) or at[-1] == at[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[at[0]:at[-1]], at - at[0]


def words_of(texts: pa.Array, in_word: np.ndarray) -> Words:
    """Lower-case A-Z and hash every maximal run of the bytes marked in ``in_word``."""
    data, at = text_bytes(texts)
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none.view(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none, data, at, data.astype(np.uint64))
    inside = in_word[data]
    first, last = inside.copy(), inside.copy()
    first[1:] &= ~inside[:-1]
    last[:-1] &= ~inside[1:]
    edges = at[(at > 0) & (at < len(data))]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    lower = _LOWER[data]
    sums = np.cumsum(_BYTE_VALUE[lower] * _power_table(_BASE, len(data)))
    before = np.where(starts > 0, sums[starts - 1], np.uint64(0))
    hashes = mix((sums[ends - 1] - before) * _power_table(_INVERSE, len(data))[starts])
    return Words(hashes, np.searchsorted(starts, at), starts, ends, lower, at, sums)


def run_hashes(data: np.ndarray, size: int) -> np.ndarray:
    """A hash of every ``size`` consecutive bytes."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    sums = np.concatenate([[np.uint64(0)], np.cumsum(_BYTE_VALUE[data] * _power_table(_BASE, len(data)))])
    return mix((sums[size:] - sums[:-size]) * _power_table(_INVERSE, len(data))[:len(data) - size + 1])


def text_blocks(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about ``BLOCK_BYTES`` of text each, so memory stays bounded."""
    _, at = text_bytes(batch.column(column))
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(at, at[start] + BLOCK_BYTES, "right")) - 1)
        yield batch.slice(start, stop - start)
        start = stop


def signed(x: np.ndarray) -> np.ndarray:
    """The same 64 bits as Spark's signed long."""
    return x.view(np.int64)


def lists(values: np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(values))


def whole_runs(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Regroup batches sorted by ``key`` so that no run of equal keys is cut."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut or (held and held[-1].column(key)[-1].as_py() != keys[0]):
            if cut:
                held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held)
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held)


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Where runs of equal values start, and the end."""
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def per_block(f: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable:
    """A function for ``mapInArrow`` that applies ``f`` to blocks of bounded text size."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in text_blocks(batch):
                yield f(block)
    return run

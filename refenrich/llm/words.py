"""Words of texts as 64-bit hashes, found with numpy inside Spark tasks.

A text is handled as UTF-8 bytes.  A word is a run of bytes outside a set of
ASCII separators, so words never break inside a character.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Bytes handled at once: large enough for numpy, small enough for the cache.
BLOCK_BYTES = 1 << 18
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def mixed(x: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit numbers that spreads every bit over all others."""
    x = x ^ (x >> np.uint64(30))
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _separators(*ranges: tuple[int, int]) -> np.ndarray:
    table = np.zeros(256, bool)
    for first, last in ranges:
        table[first:last + 1] = True
    return table


# Between words of prose: space and the controls tab to carriage return.
SPACES = _separators((0x20, 0x20), (0x09, 0x0D))
# Between words of letters and digits: every other ASCII character.
PUNCTUATION = _separators((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F))
_ALPHANUMERIC = _separators((0x30, 0x39), (0x41, 0x5A), (0x61, 0x7A))

_EXACT = mixed(np.arange(1, 257, dtype=np.uint64))
_FOLDED = _EXACT.copy()
_FOLDED[ord("A"):ord("Z") + 1] = _EXACT[ord("a"):ord("z") + 1]
_powers: list[np.ndarray] = []


def _powers_to(size: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse modulo 2**64."""
    if not _powers or len(_powers[0]) < size:
        inverse = np.uint64(pow(int(_FACTOR), -1, 1 << 64))
        _powers[:] = [np.multiply.accumulate(np.full(max(size, 2 * BLOCK_BYTES), base))
                      for base in (_FACTOR, inverse)]
    return _powers


class Words(NamedTuple):
    """Words of one text: their hashes and the bytes where they start and end."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def _block_words(data: np.ndarray, separators: np.ndarray, values: np.ndarray, cut: bool) -> Words:
    """Words of bytes that begin and end with a separator."""
    gap = separators[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])
    before, last = edges[::2], edges[1::2]
    if cut:
        cuts = np.flatnonzero(_ALPHANUMERIC[data[:-1]] & (PUNCTUATION & ~separators)[data[1:]])
        before, last = np.sort(np.append(before, cuts)), np.sort(np.append(last, cuts))
    powers, inverse = _powers_to(len(data))
    sums = np.cumsum(values[data] * powers[:len(data)])
    return Words(mixed((sums[last] - sums[before]) * inverse[before]), before + 1, last + 1)


def text_words(texts: list, separators: np.ndarray = SPACES, fold: bool = True,
               cut: bool = False) -> Iterator[Words]:
    """The words of each UTF-8 text; with ``fold``, A-Z count as a-z.  With
    ``cut``, a word also ends where punctuation follows an ASCII letter or digit."""
    values = _FOLDED if fold else _EXACT
    at = 0
    while at < len(texts):
        to, size = at, 0
        while to < len(texts) and (to == at or size + len(texts[to]) <= BLOCK_BYTES):
            size += len(texts[to]) + 1
            to += 1
        data = np.frombuffer(b"\n" + b"\n".join(texts[at:to]) + b"\n", np.uint8)
        found, start = [], 0
        while start < len(data) - 1:  # more than once only for a very long text
            end = min(start + 2 * BLOCK_BYTES, len(data) - 1)
            end += int(separators[data[end:]].argmax())
            part = _block_words(data[start:end + 1], separators, values, cut)
            found.append(Words(part.hashes, part.starts + start, part.ends + start))
            start = end
        hashes, starts, ends = (np.concatenate(x) for x in zip(*found))
        begin = np.cumsum([1] + [len(t) + 1 for t in texts[at:to]])
        bounds = np.searchsorted(starts, begin)
        for k in range(to - at):
            a, b = bounds[k], bounds[k + 1]
            yield Words(hashes[a:b], starts[a:b] - begin[k], ends[a:b] - begin[k])
        at = to


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of ``size`` words; of all words if there are fewer."""
    size = min(size, len(hashes))
    if size == 0:
        return hashes
    count = len(hashes) - size + 1
    out = mixed(hashes[:count])
    for k in range(1, size):
        out = mixed(out * _FACTOR + hashes[k:k + count])
    return out


def utf8(column: pa.Array | pa.ChunkedArray) -> list:
    """A string column as bytes objects, null as empty."""
    return [t or b"" for t in column.cast(pa.binary()).to_pylist()]

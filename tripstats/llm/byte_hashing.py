"""Vectorised 64-bit hashes of the words and byte strings inside Arrow text columns."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RANDOM = np.random.default_rng(20240229)
_BYTE_VALUES = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijection on 64-bit integers that spreads every bit over all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PrefixHashes:
    """Polynomial hashes of any slice of a byte array, from running sums modulo 2**64."""

    def __init__(self, content: np.ndarray):
        n = len(content)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[content] * _powers(_BASE, n), out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 2**64), n + 1)

    def slices(self, starts, stops) -> np.ndarray:
        return mixed((self.sums[stops] - self.sums[starts]) * self.back[starts])


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(max(n, 1), np.uint64(base))
    values[0] = 1
    return np.multiply.accumulate(values)[:n]


def text_bytes(column: pa.Array) -> list[np.ndarray]:
    """The UTF-8 bytes of each text, without copies; a null text has none."""
    column = column.cast(pa.large_string()).fill_null("")
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset: column.offset + len(column) + 1]
    data = column.buffers()[2]
    content = np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)
    return [content[a:b] for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]


def shingle_sets(column: pa.Array, words: int, most_bytes: int = 2_000_000) -> Iterator[np.ndarray]:
    """For each text the sorted distinct hashes of its runs of ``words`` words.

    Words are runs of bytes other than ASCII white space, with A-Z in lower case. A text
    with fewer words gives one hash, of all of them; a text without words gives none.
    """
    group: list[np.ndarray] = []
    held = 0
    for content in text_bytes(column):
        group.append(content)
        held += len(content) + 1
        if held > most_bytes:
            yield from _shingles(group, words)
            group, held = [], 0
    if group:
        yield from _shingles(group, words)


def _shingles(texts: list[np.ndarray], words: int) -> Iterator[np.ndarray]:
    gap = np.array([0x20], np.uint8)
    content = _LOWER[np.concatenate([part for text in texts for part in (text, gap)])]
    solid = np.concatenate([[False], ~_SPACE[content]])
    edges = np.flatnonzero(solid[1:] != solid[:-1])
    starts, stops = edges[::2], edges[1::2]
    hashes = PrefixHashes(content).slices(starts, stops)
    rolled = hashes.copy()
    for k in range(1, min(words, len(hashes))):
        rolled[:len(hashes) - k] = rolled[:len(hashes) - k] * np.uint64(_BASE) + hashes[k:]
    rolled = mixed(rolled)
    ends = np.cumsum([len(text) + 1 for text in texts])
    bounds = np.concatenate([[0], np.searchsorted(starts, ends)]).tolist()
    for first, last in zip(bounds[:-1], bounds[1:]):
        if last - first >= words:
            yield np.unique(rolled[first: last - words + 1])
        elif last > first:
            whole = hashes[first: first + 1]
            for k in range(first + 1, last):
                whole = mixed(whole ^ (hashes[k: k + 1] >> np.uint64(1)))
            yield mixed(whole ^ np.uint64(last - first))
        else:
            yield np.empty(0, np.uint64)

"""Word hashing for whole batches of texts, vectorised over the bytes.

Texts are handled as UTF-8 bytes: A-Z are lower-cased, a table says which bytes
separate words, and every word gets a 64-bit hash. A batch is processed in pieces
of a few MB, so the temporary arrays stay small; only a single text longer than
that makes them larger.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

PIECE_BYTES = 2 << 20
WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Everything in ASCII but digits and letters; upper case never occurs after lower-casing.
NOT_ALPHANUMERIC = np.ones(256, bool)
NOT_ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False

_BASE = 0x9E3779B97F4A7C15
_BYTE_VALUES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = np.ones((2, 0), np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _power_table(n: int) -> np.ndarray:
    """Powers of the hash base and of its inverse, modulo 2**64."""
    global _powers
    if _powers.shape[1] < n:
        table = np.empty((2, n), np.uint64)
        for row, base in zip(table, (_BASE, pow(_BASE, -1, 2**64))):
            row[:] = base
            row[0] = 1
            np.multiply.accumulate(row, out=row)
        if n > 4 * PIECE_BYTES:  # made for one very long text: not kept
            return table
        _powers = table
    return _powers


class Words(NamedTuple):
    """The lower-cased words of some texts, in order. Text ``i`` has the words ``bounds[i]`` to ``bounds[i + 1]``.

    Word ``j`` is ``data[begin[j]:end[j]]``, where ``data`` has all texts with a space around each.
    """

    data: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray


def find_words(texts: list[bytes], separators: np.ndarray) -> Words:
    data = np.frombuffer(b" " + b" ".join(texts).lower() + b" ", np.uint8)
    power, inverse = _power_table(len(data))
    gap = separators[data]
    edges = np.flatnonzero(gap[1:] != gap[:-1])  # the last byte before each word begins or ends
    before, last = edges[0::2], edges[1::2]
    sums = np.cumsum(_BYTE_VALUES[data] * power[:len(data)])
    hashes = mix((sums[last] - sums[before]) * inverse[before + 1])
    ends = np.cumsum([len(t) + 1 for t in texts])
    bounds = np.concatenate(([0], np.searchsorted(before, ends))).astype(np.int64)
    return Words(data, before + 1, last + 1, hashes, bounds)


def hash_words(texts: list[bytes], separators: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all texts in order, and where each text's begin.

    Text ``i`` has the words ``hashes[bounds[i]:bounds[i + 1]]``.
    """
    words = find_words(texts, separators)
    return words.hashes, words.bounds


def spaced(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All words one after another, each followed by one space, and where each begins.

    The words ``i`` to ``j`` with single spaces are ``spaced[offsets[i]:offsets[j + 1] - 1]``.
    """
    offsets = np.concatenate(([0], np.cumsum(words.end - words.begin + 1)))
    source = np.repeat(words.begin - offsets[:-1], np.diff(offsets)) + np.arange(offsets[-1])
    joined = words.data[source]
    joined[offsets[1:] - 1] = 0x20
    return joined, offsets


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key the number of its value, and where each value occurs first."""
    number, values = pd.factorize(keys)
    first = np.empty(len(values), np.int64)
    first[number[::-1]] = np.arange(len(keys))[::-1]
    return number, first


def runs(hashes: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of ``k`` words; run ``i`` begins at word ``i``."""
    n = max(0, len(hashes) - k + 1)
    total = np.full(n, k, np.uint64)
    for j in range(k):
        total = total * np.uint64(_BASE) + hashes[j:j + n]
    return mix(total)


def pieces(batches: Iterator[pa.RecordBatch], column: str, most: int = PIECE_BYTES) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Each batch in slices of about ``most`` bytes of text, with the texts as bytes (null: empty)."""
    for batch in batches:
        texts = [t or b"" for t in batch.column(column).cast(pa.binary()).to_pylist()]
        begin = size = 0
        for i, t in enumerate(texts):
            size += len(t)
            if size >= most or i == len(texts) - 1:
                yield batch.slice(begin, i + 1 - begin), texts[begin:i + 1]
                begin, size = i + 1, 0

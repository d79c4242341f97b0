"""Words and hashes of whole Arrow batches of text, as numpy arrays.

Texts are read from the Arrow buffers as UTF-8 bytes and never become Python
strings. Work runs in pieces of a few megabytes cut between words, so one very long
text needs no more memory than many short ones (apart from the results, a few bytes
per word). Equal words have equal 64-bit hashes; different ones collide with a
probability of about 2**-60 a pair.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 17
SPACE = np.zeros(256, bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True
LETTERS = np.zeros(256, bool)
LETTERS[[*range(ord("a"), ord("z") + 1), *range(ord("A"), ord("Z") + 1), *range(ord("0"), ord("9") + 1), *range(128, 256)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32
SAME = np.arange(256, dtype=np.uint8)

_BYTE_CODE = np.random.default_rng(20240607).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _powers(n: int) -> np.ndarray:
    out = np.full(n, _BASE, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_POWERS = _powers(4096)


def mix(h: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: spreads every input bit over the whole word."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h ^= h >> np.uint64(27)
    h *= np.uint64(0x94D049BB133111EB)
    h ^= h >> np.uint64(31)
    return h


@dataclass
class Words:
    """The words of a batch: bounds are byte positions in ``data``, ``doc`` the row of each word."""

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray
    doc: np.ndarray
    first: np.ndarray  # index of each row's first word; one entry more than rows

    @property
    def rows(self) -> int:
        return len(self.offsets) - 1


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a string column and row offsets into them; null counts as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string())
    if column.null_count:
        column = column.fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def _cuts(data: np.ndarray, offsets: np.ndarray, separator: np.ndarray) -> Iterator[tuple[int, int]]:
    """Pieces of about CHUNK_BYTES that no word crosses."""
    at, end = 0, len(data)
    while at < end:
        to = min(at + CHUNK_BYTES, end)
        if to < end:
            row = int(np.searchsorted(offsets, to, "right")) - 1
            if offsets[row] > at:
                to = int(offsets[row])
            else:
                # Inside one long text: go back to a separator, or on to the next one.
                back = np.flatnonzero(separator[data[at:to]])
                if len(back):
                    to = at + int(back[-1]) + 1
                else:
                    limit = int(offsets[row + 1])
                    while to < limit and not separator[data[to]]:
                        ahead = np.flatnonzero(separator[data[to : to + CHUNK_BYTES]])
                        to = min(limit, to + (int(ahead[0]) if len(ahead) else CHUNK_BYTES))
        yield at, to
        at = to


def hash_spans(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """64-bit hashes of byte spans that are in order and don't overlap, after mapping bytes by ``fold``."""
    if not len(start):
        return np.zeros(0, np.uint64)
    length = end - start
    code = _BYTE_CODE[fold]
    powers = _POWERS if length.max() <= len(_POWERS) else _powers(int(length.max()))
    first = np.zeros(len(start), np.int64)
    np.cumsum(length[:-1], out=first[1:])
    total = int(first[-1] + length[-1])
    within = np.arange(total) - np.repeat(first, length)
    at = within + np.repeat(start, length)
    terms = code[data[at]] * powers[within]
    sums = np.add.reduceat(terms, np.minimum(first, total - 1)) if total else np.zeros(len(start), np.uint64)
    sums = np.where(length > 0, sums, 0).astype(np.uint64)
    return mix(sums + length.astype(np.uint64))


def hash_in_pieces(data: np.ndarray, start: np.ndarray, end: np.ndarray, fold: np.ndarray = SAME) -> np.ndarray:
    """Like ``hash_spans``, some spans at a time, as hashing needs some tens of bytes for each byte of text."""
    parts, at = [np.zeros(0, np.uint64)], 0
    size = np.cumsum(end - start)
    while at < len(start):
        to = max(at + 1, int(np.searchsorted(size, (size[at - 1] if at else 0) + CHUNK_BYTES, "right")))
        parts.append(hash_spans(data, start[at:to], end[at:to], fold))
        at = to
    return np.concatenate(parts)


def portions(column: pa.Array, size: int) -> Iterator[pa.Array]:
    """Slices of a text column of at most ``size`` bytes each, or of one longer text."""
    offsets, at = text_bytes(column)[1], 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + size, "right")) - 1)
        yield column.slice(at, to - at)
        at = to


def prefix_hashes(
    data: np.ndarray, start: np.ndarray, length: np.ndarray, sizes: tuple[int, ...], fold: np.ndarray = SAME
) -> np.ndarray:
    """Hashes of the first bytes of spans, one column a size; 0 where a span isn't longer than the size."""
    out = np.zeros((len(start), len(sizes)), np.uint64)
    code = _BYTE_CODE[fold]
    sums, last = np.zeros(len(start), np.uint64), max(len(data) - 1, 0)
    for k in range(max(sizes)):
        if len(start):
            sums += code[data[np.minimum(start + k, last)]] * _POWERS[k]
        if k + 1 in sizes:
            salt = np.uint64((k + 1) * 0x9E3779B9)
            out[:, sizes.index(k + 1)] = np.where(length > k + 1, mix(sums ^ salt), 0)
    return out


def words(column: pa.Array, separator: np.ndarray = SPACE, fold: np.ndarray = SAME) -> Words:
    """Words of every text: longest runs of bytes that are no separators."""
    data, offsets = text_bytes(column)
    starts, ends, hashes = [], [], []
    row_start = np.zeros(len(data) + 1, bool)
    row_start[offsets] = True
    for a, b in _cuts(data, offsets, separator):
        inside = ~separator[data[a:b]]
        before = np.empty(b - a, bool)
        before[0] = False
        before[1:] = inside[:-1]
        before &= ~row_start[a:b]
        start = np.flatnonzero(inside & ~before)
        after = np.zeros(b - a, bool)
        after[:-1] = inside[1:] & ~row_start[a + 1 : b]
        end = np.flatnonzero(inside & ~after) + 1
        starts.append(start + a)
        ends.append(end + a)
        hashes.append(hash_spans(data[a:b], start, end, fold))
    start = np.concatenate(starts) if starts else np.zeros(0, np.int64)
    end = np.concatenate(ends) if ends else np.zeros(0, np.int64)
    hashed = np.concatenate(hashes) if hashes else np.zeros(0, np.uint64)
    first = np.searchsorted(start, offsets)
    doc = np.repeat(np.arange(len(offsets) - 1, dtype=np.int32), np.diff(first))
    return Words(data, offsets, start, end, hashed, doc, first)


def windows(found: Words, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Index of the first word and hash of every run of ``n`` words within one text."""
    total = len(found.hash) - n + 1
    if total <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(found.doc[:total] == found.doc[n - 1 :])
    out = np.full(len(at), n, np.uint64)
    for k in range(n):
        out *= np.uint64(0xD6E8FEB86659FD93)
        out += found.hash[at + k]
    return at, mix(out)


def repeated(keys: np.ndarray) -> np.ndarray:
    """True where a key occurs more than once in ``keys``."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    return Lookup(twice).find(keys) >= 0


class Lookup:
    """Positions of 64-bit hashes in a sorted array without repeats, found from where their leading bits begin."""

    BITS = 21

    def __init__(self, keys: np.ndarray):
        self.keys = keys
        self._bits = min(self.BITS, max(10, int(len(keys) * 4).bit_length()))
        self._first = np.zeros((1 << self._bits) + 1, np.int32)
        np.cumsum(np.bincount(self._slot(keys), minlength=1 << self._bits), out=self._first[1:])

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        return (keys >> np.uint64(64 - self._bits)).astype(np.int64)

    def find(self, keys: np.ndarray) -> np.ndarray:
        out = np.full(len(keys), -1, np.int64)
        slot = self._slot(keys)
        at, end = self._first[slot], self._first[slot + 1]
        left = np.flatnonzero(at < end)
        at, end, wanted = at[left], end[left], keys[left]
        while len(left):
            hit = self.keys[at] == wanted
            out[left[hit]] = at[hit]
            on = np.flatnonzero(~hit & (at + 1 < end))
            left, at, end, wanted = left[on], at[on] + 1, end[on], wanted[on]
        return out

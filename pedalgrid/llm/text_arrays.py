"""Word and character hashes of whole text columns as NumPy arrays.

The functions take an Arrow string array and work on its UTF-8 bytes, so a
batch is hashed by a few vector operations instead of a Python loop over
words. Words are maximal runs of bytes outside the ASCII white space
(space, tab, line feed, vertical tab, form feed, carriage return); letters
A-Z are folded to lower case.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

U64 = np.uint64
# Text is hashed in runs of about this many bytes, whatever the batch size.
RUN_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[9, 10, 11, 12, 13, 32]] = True
# Every ASCII character but letters and digits; bytes of other characters belong to words.
NOT_ALNUM = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32


def mix(h: np.ndarray) -> np.ndarray:
    """Finalize 64-bit hashes so that every input bit reaches every output bit."""
    h = h ^ (h >> U64(30))
    h = h * U64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> U64(27))
    h = h * U64(0x94D049BB133111EB)
    return h ^ (h >> U64(31))


_BYTE_CODE = mix(np.arange(1, 257, dtype=U64))


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    def __init__(self):
        self.up = np.ones(1, dtype=U64)
        self.down = np.ones(1, dtype=U64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, RUN_BYTES + 4096)
            inverse = pow(_BASE, -1, 1 << 64)
            for name, base in (("up", _BASE), ("down", inverse)):
                steps = np.full(size, base, dtype=U64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))
        return self.up[:n], self.down[:n]


_POWERS = _Powers()


class Prefixes:
    """Hashes of any byte ranges of one array, from running sums."""

    def __init__(self, raw: np.ndarray):
        up, self.down = _POWERS.upto(len(raw) + 1)
        self.sums = np.zeros(len(raw) + 1, dtype=U64)
        np.cumsum(_BYTE_CODE[raw] * up[:-1], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self.sums[end] - self.sums[start]) * self.down[start])


def utf8(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(bytes, offsets) of an Arrow string array; NULL counts as an empty text."""
    arr = texts.cast(pa.large_string()).fill_null("")
    offsets = np.frombuffer(arr.buffers()[1], dtype=np.int64)[arr.offset : arr.offset + len(arr) + 1]
    data = arr.buffers()[2]
    if data is None or len(arr) == 0:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(arr) + 1, dtype=np.int64)
    raw = np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]]
    return raw, offsets - offsets[0]


def runs(texts: pa.Array, max_bytes: int = RUN_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of ``texts`` that hold about ``max_bytes`` bytes each."""
    _, offsets = utf8(texts)
    start, n = 0, len(texts)
    while start < n:
        end = int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        end = min(n, max(end, start + 1))
        yield start, end
        start = end


def word_hashes(
    texts: pa.Array, breaks: np.ndarray = _IS_SPACE, prefix: int | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, bounds): one 64-bit hash per word; row i owns ``bounds[i]:bounds[i+1]``.

    ``breaks`` marks the bytes between words. With ``prefix``, only that many
    bytes at the start of each word are hashed.
    """
    raw, offsets = utf8(texts)
    n = len(raw)
    if n == 0:
        return np.zeros(0, dtype=U64), np.zeros(len(texts) + 1, dtype=np.int64)
    inside = ~breaks[raw]
    first = np.zeros(n + 1, dtype=bool)
    first[offsets] = True
    starts_mask = inside.copy()
    starts_mask[1:] &= ~inside[:-1] | first[1:n]
    ends_mask = inside.copy()
    ends_mask[:-1] &= ~inside[1:] | first[1:n]
    starts = np.flatnonzero(starts_mask)
    ends = np.flatnonzero(ends_mask) + 1
    out = np.empty(len(starts), dtype=U64)
    at = 0
    while at < len(starts):
        origin = int(starts[at])
        to = max(at + 1, int(np.searchsorted(ends, origin + RUN_BYTES, side="right")))
        piece = _FOLD[raw[origin : int(ends[to - 1])]]
        up, down = _POWERS.upto(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, dtype=U64)
        np.cumsum(_BYTE_CODE[piece] * up[:-1], out=sums[1:])
        s, e = starts[at:to] - origin, ends[at:to] - origin
        if prefix is not None:
            e = np.minimum(e, s + prefix)
        out[at:to] = mix((sums[e] - sums[s]) * down[s])
        at = to
    return out, np.searchsorted(starts, offsets)


def shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Per text: the sorted distinct hashes of its ``width``-word shingles.

    A text with fewer words has its whole word sequence as one shingle; a
    text without words has an empty set.
    """
    for start, end in runs(texts):
        words, bounds = word_hashes(texts.slice(start, end - start))
        combined = np.zeros(max(0, len(words) - width + 1), dtype=U64)
        for k in range(width):
            factor = U64(pow(_BASE, 3 * k + 2, 1 << 64))
            combined += words[k : k + len(combined)] * factor
        combined = mix(combined)
        for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
            if b - a >= width:
                hashes = np.sort(combined[a : b - width + 1])
                keep = np.empty(len(hashes), dtype=bool)
                keep[0] = True
                np.not_equal(hashes[1:], hashes[:-1], out=keep[1:])
                yield hashes[keep]
            elif b > a:
                whole = U64(b - a)
                for h in words[a:b]:
                    whole = mix(np.array([whole * U64(_BASE) + h], dtype=U64))[0]
                yield np.array([whole], dtype=U64)
            else:
                yield np.zeros(0, dtype=U64)

"""Word shingles of whole texts as 64-bit hashes, computed on byte arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return, with A-Z lower-cased. White space and A-Z are single
bytes that never occur inside a longer UTF-8 character, so bytes suffice.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WIDTH = 5
# slices of a batch are worked on in turn, so memory follows this and not the batch
SLICE_BYTES = 1 << 20
PORTION = 1 << 22
HASHED_BYTES = 1 << 17

_BASE = np.uint64(0x9E3779B97F4A7C15)
_WEIGHTS = np.array([0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB,
                     0x8EBC6AF09C88C6E3, 0x589965CC75374CC3], dtype=np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def in_portions(batches, column: str, size: int = PORTION):
    """The rows of ``batches`` in portions with about ``size`` bytes of ``column``, so memory follows that and not the batch."""
    for batch in batches:
        total = np.cumsum(pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
        start = 0
        while start < len(total):
            end = max(start + 1, int(np.searchsorted(total, (total[start - 1] if start else 0) + size, side="right")))
            yield batch.slice(start, end - start)
            start = end


def text_slices(column: pa.Array):
    """Yield (first row, bounds, bytes) over runs of rows of about SLICE_BYTES.

    ``bounds`` has one more entry than the run has rows; a null text is empty.
    """
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset:column.offset + len(column) + 1]
    data = column.buffers()[2]
    data = np.frombuffer(data, dtype=np.uint8) if data is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SLICE_BYTES, side="right")) - 1)
        end = min(end, len(column))
        yield row, offsets[row:end + 1] - offsets[row], data[offsets[row]:offsets[end]]
        row = end


def word_hashes(bounds: np.ndarray, data: np.ndarray, punctuation: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of a run of texts, each text's bounds among them, and where they start.

    A word's hash sums its bytes, each times a weight of its place. The weights
    are unrelated numbers, so no pattern of letters makes two words collide, as
    it can with the powers of one base. With ``punctuation``, a comma or full stop that ends a word is one of its own.
    """
    lower = data + np.where((data >= 65) & (data <= 90), np.uint8(32), np.uint8(0))
    solid = ~((data == 32) | ((data >= 9) & (data <= 13)))
    begins = solid.copy()
    begins[1:] &= ~solid[:-1]
    if punctuation and len(data) > 2:
        ends = (data[1:-1] == 44) | (data[1:-1] == 46)
        begins[1:-1] |= ends & (lower[:-2] >= 97) & (lower[:-2] <= 122) & ~solid[2:]
    firsts = bounds[:-1][bounds[:-1] < bounds[1:]]
    begins[firsts] = solid[firsts]
    starts = np.flatnonzero(begins)
    if not len(starts):
        return np.zeros(0, np.uint64), np.zeros(len(bounds), np.int64), starts
    value = np.zeros(len(starts), np.uint64)
    for low in range(int(starts[0]), len(data), HASHED_BYTES):
        high = min(low + HASHED_BYTES, len(data))
        first, last = int(np.searchsorted(starts, low, side="right")) - 1, int(np.searchsorted(starts, high))
        cuts = np.maximum(starts[first:last] - low, 0)
        # place of each byte in its word, counting the white space behind it too
        place = np.arange(low, high) - np.repeat(starts[first:last], np.diff(np.append(cuts, high - low)))
        weights = mix((place + 1).astype(np.uint64) * _BASE)
        value[first:last] += np.add.reduceat((lower[low:high].astype(np.uint64) + np.uint64(1)) * weights * solid[low:high], cuts)
    return mix(value), np.searchsorted(starts, bounds), starts


def shingle_sets(column: pa.Array):
    """Yield per text its sorted distinct shingle hashes (uint64).

    A text of fewer than WIDTH words has its whole word sequence as its one
    shingle; a text without words has none.
    """
    for _, bounds, data in text_slices(column):
        words, at, _ = word_hashes(bounds, data)
        runs = np.zeros(0, np.uint64)
        if len(words) >= WIDTH:
            n = len(words) - WIDTH + 1
            runs = np.zeros(n, np.uint64)
            for k in range(WIDTH):
                runs += words[k:k + n] * _WEIGHTS[k]
            runs = mix(runs)
        for a, b in zip(at[:-1].tolist(), at[1:].tolist()):
            if b - a >= WIDTH:
                found = np.sort(runs[a:b - WIDTH + 1])
                yield found[np.append(True, found[1:] != found[:-1])]
            elif b > a:
                # the word count keeps short sequences apart from full shingles
                yield mix((words[a:b] * _WEIGHTS[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)

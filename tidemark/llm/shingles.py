"""Distinct word shingles of whole texts as 64-bit hashes, computed on Arrow buffers.

Words are runs of bytes other than ASCII white space, with A-Z lower-cased. The work is
vectorised over blocks of documents, and a text longer than a block is read in pieces. So
memory follows the block size and the number of words, not the batch.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

WORDS_PER_SHINGLE = 5
BLOCK_BYTES = 1 << 20

_BASE = np.uint64(0x9E3779B97F4A7C15)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_WORD_WEIGHTS = np.array(
    [0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64
)
_IS_WORD = np.ones(256, bool)
_IS_WORD[[0x20, *range(0x09, 0x0E)]] = False
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over the 64 output bits (one-to-one)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, UTF-8 bytes, row offsets into them) for runs of rows of about `block_bytes`.

    Null counts as empty text. A text longer than a block gets a block of its own.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = max(first + 1, int(np.searchsorted(offsets, offsets[first] + block_bytes, "right")) - 1)
        last = min(last, len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@functools.cache
def powers(base: np.uint64, count: int) -> np.ndarray:
    values = np.full(count, base, np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def word_hashes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash of every word, and per row the offset of its first word (one more at the end).

    A word's hash is a difference of running sums over its bytes. The sums go on from piece
    to piece, so a word may be longer than a piece.
    """
    positions, before, after, scales = [], [], [], []
    total = np.zeros(1, np.uint64)
    for first in range(0, max(1, len(data)), BLOCK_BYTES):
        piece = data[first : first + BLOCK_BYTES]
        last = first + len(piece)
        inside = _IS_WORD[piece]
        starts, ends = inside.copy(), inside.copy()
        starts[1:] &= ~inside[:-1]
        starts[:1] &= first == 0 or not _IS_WORD[data[first - 1]]
        ends[:-1] &= ~inside[1:]
        ends[-1:] &= last == len(data) or not _IS_WORD[data[last]]
        edges = offsets[:-1][(offsets[:-1] >= first) & (offsets[:-1] < last)] - first
        starts[edges] = inside[edges]
        edges = offsets[1:][(offsets[1:] > first) & (offsets[1:] <= last)] - first - 1
        ends[edges] = inside[edges]
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((_LOWER[piece].astype(np.uint64) + np.uint64(1)) * powers(_BASE, BLOCK_BYTES)[: len(piece)], out=sums[1:])
        sums = sums * np.uint64(pow(int(_BASE), first, 1 << 64)) + total
        total = sums[-1:]
        positions.append(starts + first)
        before.append(sums[starts])
        after.append(sums[ends + 1])
        scales.append(powers(_BASE_INVERSE, BLOCK_BYTES)[starts] * np.uint64(pow(int(_BASE_INVERSE), first, 1 << 64)))
    hashes = (np.concatenate(after) - np.concatenate(before)) * np.concatenate(scales)
    return mix(hashes), np.searchsorted(np.concatenate(positions), offsets)


def shingle_sets(texts: pa.Array, width: int = WORDS_PER_SHINGLE) -> Iterator[np.ndarray]:
    """One sorted array of distinct hashes per text, of its shingles of `width` words (at most five).

    A text with fewer words has a single shingle, its whole word sequence. A null, empty
    or blank text has none.
    """
    for _, data, offsets in text_blocks(texts):
        words, first_word = word_hashes(data, offsets)
        long_enough = max(0, len(words) - width + 1)
        shingles = np.zeros(long_enough, np.uint64)
        for i, weight in enumerate(_WORD_WEIGHTS[:width]):
            shingles += words[i : i + long_enough] * weight
        shingles = mix(shingles)
        for first, last in zip(first_word[:-1], first_word[1:], strict=True):
            count = last - first
            if count >= width:
                yield np.unique(shingles[first : last - width + 1])
            elif count:
                whole = (words[first:last] * _WORD_WEIGHTS[:count]).sum(dtype=np.uint64, keepdims=True)
                yield mix(whole + np.uint64(count))
            else:
                yield np.zeros(0, np.uint64)

"""Hashed byte n-grams of whole texts as count vectors, computed on Arrow buffers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tidemark.llm.shingles import text_blocks

_SPACE = 0x20
_FOLDED = np.arange(256, dtype=np.uint8)
_FOLDED[ord("A") : ord("Z") + 1] += 32
_FOLDED[:0x21] = _SPACE
_BLOCK_BYTES = 1 << 18


def ngram_counts(texts: pa.Array, buckets: int, sizes: tuple[int, ...], fold: bool = True) -> Iterator[np.ndarray]:
    """Yield blocks of rows with the number of n-grams per bucket, in the order of `texts`.

    `fold` lower-cases A-Z and treats control characters as spaces; n-grams of spaces alone
    still count. N-grams never reach into the next text.
    """
    for _, data, offsets in text_blocks(texts, _BLOCK_BYTES):
        rows = len(offsets) - 1
        counts = np.zeros(rows * buckets)
        # A text longer than a block is counted in pieces, which overlap by the n-grams that begin in the first.
        for first in range(0, len(data), _BLOCK_BYTES):
            piece = data[first : first + _BLOCK_BYTES + max(sizes) - 1]
            row = np.repeat(np.arange(rows), np.diff(np.clip(offsets, first, first + len(piece))))
            values = (_FOLDED[piece] if fold else piece).astype(np.uint32) + np.uint32(1)
            for size in sizes:
                last = min(len(values) - size + 1, _BLOCK_BYTES)
                if last <= 0:
                    continue
                hashes = np.full(last, size, np.uint32)
                for i in range(size):
                    hashes = (hashes ^ values[i : i + last]) * np.uint32(0x01000193)
                hashes ^= hashes >> np.uint32(15)
                within = row[:last] == row[size - 1 : size - 1 + last]
                slots = row[:last] * buckets + hashes % np.uint32(buckets)
                counts += np.bincount(slots[within], minlength=rows * buckets)
        yield counts.reshape(rows, buckets)

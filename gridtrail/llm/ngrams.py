"""Counts of hashed byte trigrams, the features that the text models share."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_BLOCK = 1 << 20
_MIX = np.uint32(2654435769)  # 2^32 / golden ratio


def trigram_counts(text: str | None, bits: int) -> np.ndarray:
    """How often each of ``2**bits`` buckets occurs among the byte trigrams of a whole text.

    A blank stands before and after the text, so one character gives a trigram;
    null and empty texts give none.
    """
    counts = np.zeros(1 << bits, dtype=np.int64)
    if not text:
        return counts
    data = np.frombuffer(b" " + text.encode("utf-8", "replace") + b" ", dtype=np.uint8)
    for start in range(0, len(data) - 2, _BLOCK):
        block = data[start : start + _BLOCK + 2].astype(np.uint32)
        code = (block[:-2] << np.uint32(16)) | (block[1:-1] << np.uint32(8)) | block[2:]
        counts += np.bincount((code * _MIX) >> np.uint32(32 - bits), minlength=1 << bits)
    return counts


def unit_rows(counts: np.ndarray) -> np.ndarray:
    """Square roots of counts scaled to unit length; rows without counts stay zero."""
    total = counts.sum(axis=1, keepdims=True)
    return np.sqrt(counts / np.maximum(total, 1)).astype(np.float32)


def trigram_matrix(texts: pa.Array, bits: int) -> np.ndarray:
    """One row of counts per text."""
    return np.stack([trigram_counts(t.as_py(), bits) for t in texts])

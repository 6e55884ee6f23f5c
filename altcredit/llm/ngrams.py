"""Hashed word n-grams of Arrow text columns, for use inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

#: Texts handled at once within a task, in bytes.
SLICE_BYTES = 8_000_000


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a fixed one-to-one mapping)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def odd_numbers(count: int, seed: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(0, 2**63, count, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def slices(batch: pa.RecordBatch, text_col: str = "text", size: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive parts of ``batch`` of about ``size`` bytes of text, one row at least."""
    lengths = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
    ends, start = np.cumsum(lengths, dtype=np.int64), 0
    while start < batch.num_rows:
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        yield batch.slice(start, stop - start)
        start = stop


def split_words(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All words of all texts end to end, and each text's bounds; null has none."""
    texts = pc.utf8_trim_whitespace(pc.fill_null(texts, ""))
    split = pc.utf8_split_whitespace(texts)
    words, counts = split.flatten(), pc.list_value_length(split).to_numpy()
    full = pc.greater(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    if not full.all():  # an empty text splits into one empty word
        words, counts = words.filter(pa.array(np.repeat(full, counts))), np.where(full, counts, 0)
    return words.dictionary_encode(), np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def hashed_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words of all texts, and each text's bounds."""
    words, bounds = split_words(texts)
    values = pd.util.hash_array(words.dictionary.to_numpy(zero_copy_only=False).astype(object), categorize=False)
    return (values[words.indices.to_numpy()] if len(values) else np.zeros(0, np.uint64)), bounds


def hashed_ngrams(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words, and each text's bounds; a shorter text is one run."""
    words, bounds = hashed_words(texts)
    counts = np.diff(bounds)
    weights = odd_numbers(n, 5)
    padded = np.concatenate([words, np.zeros(n, np.uint64)])
    runs = np.zeros(len(words), np.uint64)
    for k in range(n):
        runs += padded[k : k + len(words)] * weights[k]
    for i in np.flatnonzero((counts > 0) & (counts < n)):
        a, b = bounds[i], bounds[i + 1]
        runs[a] = (words[a:b] * weights[: b - a]).sum(dtype=np.uint64)
    kept = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    starts = np.concatenate([[0], np.cumsum(kept)])
    at = np.arange(starts[-1]) + np.repeat(bounds[:-1] - starts[:-1], kept)
    return mixed(runs[at]), starts

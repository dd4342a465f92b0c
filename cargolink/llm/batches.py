"""Executor-side helpers for reading Arrow text batches and hashing word n-grams."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


def iter_utf8_texts(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, with nulls as empty. Bytes split on ASCII whitespace only."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_chunk_bounds(texts: pa.Array, chunk_size: int) -> Iterator[tuple[int, int]]:
    """Yield the index bounds of chunks of about ``chunk_size`` bytes, never splitting a text.

    Workers are reused across tasks, so unused Arrow memory is released after the last chunk.
    """
    chunk_ids = (
        pc.binary_length(texts).fill_null(0).to_numpy().cumsum(dtype=np.int64)
        // chunk_size
    )
    yield from pairwise(
        [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(texts)]
    )
    pa.default_memory_pool().release_unused()


def hash_ngrams(words: list[bytes], n: int) -> np.ndarray:
    """Return a 64-bit hash of each word n-gram. Requires at least ``n`` words."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return np.correlate(hashes, _HASH_BASE ** np.arange(n, dtype=np.uint64), "valid")


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate like ``np.unique``, but much faster on short arrays of hashes."""
    sorted_values = np.sort(values)
    is_first = np.ones(len(sorted_values), bool)
    is_first[1:] = sorted_values[1:] != sorted_values[:-1]
    return sorted_values[is_first]

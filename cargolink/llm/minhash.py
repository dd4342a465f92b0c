"""Executor-side shingling, MinHash signatures and similarity checks."""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cargolink.llm.batches import hash_ngrams, sorted_distinct

# Signatures store 16 bits per MinHash value, so unrelated values collide with probability 1/65,536.
MINIMUM_TYPE = np.dtype("<u2")

_SHINGLE_BATCH_SIZE = 256


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    A pair with Jaccard similarity s shares no band with probability (1 - s^rows)^bands. With the
    defaults, this false negative rate is 1.3e-6 at the threshold and 2.4e-9 at 0.8.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 50
    rows: int = 5
    seed: int = 0

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes.

        A non-blank text with fewer than ``shingle_words`` words forms a single shingle.
        """
        words = text.lower().split()
        if not words:
            return np.empty(0, np.uint64)
        return sorted_distinct(hash_ngrams(words, min(self.shingle_words, len(words))))

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Compute the MinHash signature of a shingle set using multiply-add hash functions."""
        multipliers, addends = self._functions
        keys = (shingles >> 32).astype(np.uint32)[:, None]
        min_hashes = np.full(len(addends), 0xFFFFFFFF, np.uint32)
        for start in range(0, len(keys), _SHINGLE_BATCH_SIZE):
            hashes = keys[start : start + _SHINGLE_BATCH_SIZE] * multipliers
            hashes += addends
            np.minimum(min_hashes, hashes.min(axis=0), out=min_hashes)
        return (min_hashes ^ (min_hashes >> 16)).astype(MINIMUM_TYPE)

    @property
    def min_agreement(self) -> float:
        """Required signature matches: five standard deviations below the mean at the threshold."""
        num_hashes = self.bands * self.rows
        threshold = self.min_percent / 100
        return num_hashes * threshold - 5 * math.sqrt(
            num_hashes * threshold * (1 - threshold)
        )

    def plausible(
        self, signatures: np.ndarray, other_signatures: np.ndarray
    ) -> np.ndarray:
        """Check which signatures match closely enough to warrant an exact set comparison."""
        return (
            np.count_nonzero(signatures == other_signatures, axis=-1)
            >= self.min_agreement
        )

    def linked(self, set_a: np.ndarray, set_b: np.ndarray) -> bool:
        """Check whether two complete, non-empty shingle sets meet the Jaccard threshold."""
        num_shared = np.count_nonzero(
            set_b.take(set_b.searchsorted(set_a), mode="clip") == set_a
        )
        return 100 * num_shared >= self.min_percent * (
            len(set_a) + len(set_b) - num_shared
        )

    def spanning_links(
        self,
        components: np.ndarray,
        signatures: np.ndarray,
        shingle_sets: Sequence[np.ndarray],
        left: np.ndarray,
        right: np.ndarray,
    ) -> Iterator[tuple[int, int]]:
        """Yield a spanning forest of the near-duplicate edges between ``left`` and ``right`` nodes.

        Nodes in the same component are already connected and are never compared. Each edge merges
        two components, so there are fewer edges than nodes.
        """
        components = components.copy()
        unvisited = right.copy()
        for i in np.flatnonzero(left).tolist():
            unvisited[i] = False
            unconnected = np.flatnonzero(unvisited & (components != components[i]))
            candidates = unconnected[
                self.plausible(signatures[unconnected], signatures[i])
            ]
            for j in candidates.tolist():
                if components[j] != components[i] and self.linked(
                    shingle_sets[i], shingle_sets[j]
                ):
                    components[components == components[j]] = components[i]
                    yield i, j

    def unpack_signatures(self, packed: Sequence[bytes]) -> np.ndarray:
        """Deserialize packed signatures into a matrix with one signature per row."""
        return np.frombuffer(b"".join(packed), MINIMUM_TYPE).reshape(
            -1, self.bands * self.rows
        )

    @cached_property
    def _functions(self) -> tuple[np.ndarray, np.ndarray]:
        rng = np.random.default_rng(self.seed)
        multipliers, addends = rng.integers(
            1 << 32, size=(2, self.bands * self.rows), dtype="u4"
        )
        return multipliers | 1, addends

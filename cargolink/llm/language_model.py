"""Per-word language scoring based on Unicode script and character n-grams."""

import sys
import unicodedata
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Unicode blocks of the major scripts. A mixed-script word is assigned the one listed last.
SCRIPT_RANGES = {
    "other": [(0, sys.maxunicode)],
    "latin": [(0x0041, 0x02FF), (0x1E00, 0x1EFF)],
    "greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x0400, 0x052F)],
    "armenian": [(0x0530, 0x058F)],
    "hebrew": [(0x0590, 0x05FF)],
    "arabic": [(0x0600, 0x06FF), (0x0750, 0x077F)],
    "devanagari": [(0x0900, 0x097F)],
    "bengali": [(0x0980, 0x09FF)],
    "tamil": [(0x0B80, 0x0BFF)],
    "thai": [(0x0E00, 0x0E7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "ethiopic": [(0x1200, 0x137F)],
    "han": [(0x3400, 0x9FFF), (0x20000, 0x323AF)],
    "kana": [(0x3040, 0x30FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
}
NO_SCRIPT, MARK, FIRST_SCRIPT = 0, 1, 2
NUM_SCRIPTS = FIRST_SCRIPT + len(SCRIPT_RANGES)

NGRAM_BITS = 16
NGRAM_BUCKETS = 1 << NGRAM_BITS
MAX_NGRAM_LENGTH = 4
NUM_FEATURES = NGRAM_BUCKETS + NUM_SCRIPTS

# A language is a candidate for a script if more than this fraction of its words use that script.
MIN_SCRIPT_SHARE = 0.01
# Smoothing weight for interpolating each language's n-gram distribution with the overall mean.
BORROWED_SHARE = 0.02
# Score floor that limits how much a single word of any length can penalize a candidate.
MIN_WORD_SCORE = -6.0
EXCLUDED_SCORE = -1000.0


def build_script_table() -> np.ndarray:
    """Map each code point to its script ID, or to ``MARK`` or ``NO_SCRIPT`` for non-letters."""
    categories = np.array(
        [unicodedata.category(chr(c))[0] for c in range(sys.maxunicode + 1)]
    )
    table = np.empty(len(categories), np.uint8)
    for script_id, ranges in enumerate(SCRIPT_RANGES.values(), FIRST_SCRIPT):
        for first, last in ranges:
            table[first : last + 1] = script_id
    table[categories != "L"] = NO_SCRIPT
    table[categories == "M"] = MARK
    return table


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts, dictionary-encoded so each distinct word is stored once.

    Attributes:
        bounds: Token offsets. Text i covers tokens ``bounds[i]`` to ``bounds[i + 1]``.
        entries: The vocabulary index of each token.
        scripts, letters: The script ID and letter count of each vocabulary word.
        grams: For each n-gram length, the hash bucket of every n-gram in the vocabulary.
        owners: For each of those n-grams, the vocabulary index of the word containing it.
    """

    bounds: np.ndarray
    entries: np.ndarray
    scripts: np.ndarray
    letters: np.ndarray
    grams: list[np.ndarray]
    owners: np.ndarray

    def feature_counts(self) -> np.ndarray:
        """Return the n-gram count per bucket, followed by the word count per script."""
        word_counts = np.bincount(self.entries, minlength=len(self.scripts)).astype(
            float
        )
        weights = word_counts[self.owners]
        ngram_counts = sum(
            np.bincount(buckets, weights, NGRAM_BUCKETS) for buckets in self.grams
        )
        return np.r_[
            ngram_counts, np.bincount(self.scripts, word_counts, NUM_SCRIPTS)
        ].astype(np.int64)


def tokenize_texts(texts: pa.Array, script_table: np.ndarray) -> TokenizedTexts:
    """Tokenize non-null texts on ASCII whitespace. N-grams ignore case and stop at non-letters."""
    token_lists = pc.ascii_split_whitespace(texts)
    encoded = token_lists.flatten().dictionary_encode()
    vocab_size = len(encoded.dictionary)
    vocab = pa.ListArray.from_arrays(
        [0, vocab_size], encoded.dictionary.cast(pa.string())
    )
    vocab_text = (
        pc.binary_join(vocab, " ")[0].as_buffer().to_pybytes().decode(errors="replace")
    )
    code_points = np.frombuffer(f"{vocab_text.lower()} ".encode("utf-32-le"), np.uint32)
    word_ends = np.flatnonzero(code_points == ord(" ")) + 1
    word_starts = np.r_[0, word_ends[:-1]]
    script_ids = script_table[code_points]
    is_word_char = script_ids != NO_SCRIPT
    ngram_ends = np.flatnonzero(is_word_char | np.roll(is_word_char, 1))
    masked_chars = code_points * is_word_char
    ngram_buckets = []
    prefix_hashes = np.zeros_like(code_points)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hashes = (
            np.roll(prefix_hashes, 1) + masked_chars + (length << 24)
        ) * np.uint32(0x9E3779B1)
        ngram_buckets.append((hashes[ngram_ends] >> (32 - NGRAM_BITS)).astype(np.intp))
        prefix_hashes = hashes * is_word_char
    return TokenizedTexts(
        bounds=token_lists.offsets.to_numpy(),
        entries=encoded.indices.to_numpy(),
        scripts=np.maximum.reduceat(script_ids, word_starts),
        letters=np.add.reduceat(
            script_ids >= FIRST_SCRIPT, word_starts, dtype=np.int64
        ),
        grams=ngram_buckets,
        owners=np.repeat(np.arange(vocab_size), word_ends - word_starts)[ngram_ends],
    )


@dataclass(frozen=True)
class LanguageModel:
    """A naive Bayes model over hashed n-grams, with candidate languages for each script."""

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    candidates: np.ndarray
    scripts: np.ndarray

    @classmethod
    def from_counts(
        cls, languages: tuple[str, ...], counts: np.ndarray, script_table: np.ndarray
    ) -> "LanguageModel":
        """Build a model from ``TokenizedTexts.feature_counts``, with one column per language."""
        ngram_counts = counts[:NGRAM_BUCKETS]
        script_counts = counts[NGRAM_BUCKETS:]
        probs = ngram_counts / np.maximum(ngram_counts.sum(axis=0), 1)
        background = (
            probs.sum(axis=1, keepdims=True) / max(len(languages), 1)
            + 1 / NGRAM_BUCKETS
        )
        smoothed = (1 - BORROWED_SHARE) * probs + BORROWED_SHARE * background / 2
        candidates = script_counts > MIN_SCRIPT_SHARE * script_counts[
            FIRST_SCRIPT:
        ].sum(axis=0)
        candidates[:FIRST_SCRIPT] = False
        return cls(
            languages, np.log(smoothed).astype(np.float32), candidates, script_table
        )

    def score(self, tokens: TokenizedTexts) -> np.ndarray:
        """Return each vocabulary word's log-likelihood per language, relative to the best one.

        A word with no letters, or in a script that no language uses, scores 0 for all languages.
        """
        log_probs = sum(
            self.log_probabilities.take(buckets, axis=0) for buckets in tokens.grams
        )
        sums = [
            np.bincount(tokens.owners, column, len(tokens.scripts))
            for column in log_probs.T
        ]
        is_candidate = self.candidates.T[:, tokens.scripts]
        scores = np.array(sums) / MAX_NGRAM_LENGTH
        best = np.where(is_candidate, scores, -np.inf).max(axis=0)
        scores = np.where(
            is_candidate, np.maximum(scores - best, MIN_WORD_SCORE), EXCLUDED_SCORE
        )
        return np.ascontiguousarray((scores * is_candidate.any(axis=0)).T, np.float32)

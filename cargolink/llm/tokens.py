"""Tokenize documents and split the token ids into pieces that fit the sequence length."""

import os
import string
from collections.abc import Callable, Iterator, Sequence
from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer, pre_tokenizers

from cargolink.llm.batches import iter_chunk_bounds

ID_TYPE = np.dtype("<u4")

# Per-task limits: entries before a cache is cleared, and approximate bytes processed per chunk.
MAX_CACHE_ENTRIES = 500_000
WORKING_BYTES = 2 << 20

_ENCODE_BATCH_SIZE = 256
# Latin-1 letters are already in composed form (NFC), and each lowercases to a single character.
_LETTERS = string.ascii_letters + "".join(
    filter(str.isalpha, map(chr, range(0xC0, 0x100)))
)
_PLAIN_WORD = f"^[{_LETTERS}]+[[:punct:]]*$"
_PROBE_TEXT = (
    " It's a  PROBE,\t(with 12 Étés!!)\n\nof Größe' every\rblank\vthere\fis... "
)
_PIECE = pa.schema(
    {
        "doc_id": pa.int64(),
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids": pa.binary(),
    }
)


class Encoder:
    """Encodes texts as token ids, packed as little-endian unsigned 32-bit integers.

    A tokenizer that uses an end-of-word suffix and ignores case and whitespace encodes each word
    independently of context, so each distinct word can be encoded once and cached. Plain words are
    also lowercased and split from their punctuation here, then passed directly to the tokenizer's
    model. A probe text checks this fast path against the full tokenizer; if the ids differ, the
    encoder falls back to tokenizing whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._full = Tokenizer.from_str(tokenizer_json)
        self._full.no_truncation()
        self._full.no_padding()
        self._bare = Tokenizer(self._full.model)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self._bare.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), byte_level]
        )
        self._stems, self._rests = {}, {}

        suffix = getattr(self._full.model, "end_of_word_suffix", None)
        vocabulary = self._full.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[
            [n for token, n in vocabulary.items() if suffix and token.endswith(suffix)]
        ] = 1
        self._by_word = suffix and self._look_up(
            pa.array([_PROBE_TEXT])
        ) == self._encode_whole([_PROBE_TEXT])

    def encode(self, texts: pa.Array) -> list[bytes]:
        """Return the token ids of each non-null text, without adding special tokens."""
        if self._by_word:
            return self._look_up(texts)
        return [ids for text in texts for ids in self._encode_whole([text.as_py()])]

    def _look_up(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.flatten().dictionary_encode()
        words = dict_encoded.dictionary
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD)
        stems = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(words, string.punctuation)), ""
        )
        remainders = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
        ids = pc.binary_join_element_wise(
            _encode_cached(stems, self._stems, self._encode_stems),
            _encode_cached(remainders, self._rests, self._encode_whole),
            b"",
        )
        ids_per_text = pa.ListArray.from_arrays(
            word_lists.offsets, ids.take(dict_encoded.indices)
        )
        return pc.binary_join(ids_per_text, b"").to_pylist()

    def _encode_whole(self, texts: Sequence[str]) -> list[bytes]:
        encodings = self._full.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]

    def _encode_stems(self, stems: Sequence[str]) -> list[bytes]:
        (encoding,) = self._bare.encode_batch_fast([" ".join(stems)])
        ids = np.array(encoding.ids, ID_TYPE)
        end_offsets = (np.flatnonzero(self._ends_word[ids]) + 1) * ID_TYPE.itemsize
        packed = ids.tobytes()
        return [
            packed[start:end] for start, end in pairwise([0, *end_offsets.tolist()])
        ]


def _encode_cached(
    strings: pa.Array,
    cache: dict[str, bytes],
    encode: Callable[[Sequence[str]], list[bytes]],
) -> pa.Array:
    """Return the token ids of each string, encoding only those missing from ``cache``."""
    if len(cache) > MAX_CACHE_ENTRIES:
        cache.clear()
    cache[""] = b""
    dict_encoded = strings.dictionary_encode()
    distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
    for batch in batched(
        [text for text in distinct if text not in cache], _ENCODE_BATCH_SIZE
    ):
        cache.update(zip(batch, encode(batch), strict=True))
    return pa.array([cache[text] for text in distinct], pa.binary()).take(
        dict_encoded.indices
    )


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of at most ``capacity`` ids.

    Returns ``doc_id``, ``piece`` (zero-based), ``start``, ``length`` and the token ``ids``. The
    tokenizer file is read on the driver. Null or empty text produces only ``end_id``. Duplicate
    rows and null ids are preserved, and other columns are dropped.
    """
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    end_token = np.array([end_id], ID_TYPE).tobytes()

    def iter_pieces(doc_id: int | None, ids: bytes) -> Iterator[tuple]:
        for piece, start in enumerate(range(0, len(ids) // ID_TYPE.itemsize, capacity)):
            piece_bytes = ids[
                start * ID_TYPE.itemsize : (start + capacity) * ID_TYPE.itemsize
            ]
            yield doc_id, piece, start, len(
                piece_bytes
            ) // ID_TYPE.itemsize, piece_bytes

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encoder = None
        for batch in batches:
            encoder = encoder or Encoder(tokenizer_broadcast.value)
            for begin, end in iter_chunk_bounds(batch["text"], WORKING_BYTES):
                encoded = encoder.encode(batch["text"][begin:end].fill_null(""))
                documents = zip(batch["doc_id"][begin:end].to_pylist(), encoded)
                rows = [
                    row
                    for doc_id, ids in documents
                    for row in iter_pieces(doc_id, ids + end_token)
                ]
                yield pa.record_batch(list(zip(*rows)), _PIECE)

    texts = docs.select(
        col("doc_id").cast("bigint"), make_valid_utf8("text").alias("text")
    )
    return texts.mapInArrow(tokenize, from_arrow_schema(_PIECE))

"""Byte-level BPE tokenization, with token ids split into pieces that fit a training sequence."""

import os
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from hailhouse.llm import corpus
from hailhouse.llm.text import (
    Ragged,
    between,
    iter_blocks,
    lengths_to_offsets,
    as_ragged,
    concat_ranges,
)

TOKEN_DTYPE = np.dtype("<u4")
_BLOCK_BYTES = 4 * 2**20
_REMEMBERED_WORDS = 500_000
_REMEMBERED_BYTES = 32 * 2**20
_JOINED_WORDS, _PHRASES_PER_CALL = 64, 32
_NO_WORDS = pa.array([], pa.binary())


def default_tokenizer_file() -> str:
    """Return the path of the 50,000-token byte-level vocabulary in ``TOKENIZER_DIR``."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_file: str, max_length: int = 1024, end_id: int = 2
) -> DataFrame:
    """Tokenize each row, append ``end_id`` and split into pieces of ``max_length``. Only the first may be shorter.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids``
    (packed little-endian uint32). ``tokenizer_file`` must be readable from every executor.
    A null or empty text yields only ``end_id``. Rows with null or duplicate ids are tokenized independently,
    which preserves intentionally repeated documents. Empty input returns no rows.
    """
    tokenize = partial(_tokenize_batches, tokenizer_file, max_length, end_id)
    return corpus.select_texts(docs).mapInArrow(
        tokenize, "doc_id bigint, piece int, start bigint, length bigint, ids binary"
    )


class WordEncoder:
    """A tokenizer wrapper that caches token ids per distinct word, producing the same ids several times faster."""

    def __init__(self, tokenizer_file: str):
        self._tokenizer = Tokenizer.from_file(tokenizer_file)
        pre_tokenizer = self._tokenizer.pre_tokenizer
        is_supported = (
            isinstance(pre_tokenizer, ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
        )
        if self._tokenizer.normalizer or not is_supported:
            raise ValueError(f"{tokenizer_file} is not a plain byte-level tokenizer")
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)
        self._known = self._known_ids = _NO_WORDS

    def encode(self, text: Ragged) -> Ragged:
        if (
            len(self._known) > _REMEMBERED_WORDS
            or self._known_ids.nbytes > _REMEMBERED_BYTES
        ):
            self._known = self._known_ids = _NO_WORDS
        is_boundary = _is_word_boundary(text.values)
        num_cached = len(self._known)
        is_boundary[text.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        # Prepend the cached words so they keep their dictionary indices and new words are numbered after them.
        words = pa.concat_arrays(
            [self._known, Ragged(text.values, boundaries).to_binary()]
        ).dictionary_encode()
        self._known_ids = pa.concat_arrays(
            [self._known_ids, self._ids_of(words.dictionary[num_cached:])]
        )
        self._known = words.dictionary
        ids = as_ragged(self._known_ids.take(words.indices[num_cached:]), TOKEN_DTYPE)
        return Ragged(
            ids.values, ids.offsets[np.searchsorted(boundaries, text.offsets)]
        )

    def _ids_of(self, new_words: pa.BinaryArray) -> pa.BinaryArray:
        """Return the packed token ids of each word.

        The tokenizer is faster on longer strings, so words are concatenated where no token can span the boundary.
        """
        words = as_ragged(_decode_utf8(new_words))
        phrase_offsets = np.union1d(
            words.offsets[~_is_word_boundary(words.values)[words.offsets]],
            words.offsets[::_JOINED_WORDS],
        )
        phrases = (
            Ragged(words.values, phrase_offsets)
            .to_binary()
            .view(pa.string())
            .to_pylist()
        )
        ids = [np.empty(0, TOKEN_DTYPE)]
        for start in range(0, len(phrases), _PHRASES_PER_CALL):
            batch = phrases[start : start + _PHRASES_PER_CALL]
            (encoding,) = self._tokenizer.encode_batch_fast(
                [batch], is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, TOKEN_DTYPE))
        ids = np.concatenate(ids)
        return Ragged(
            ids,
            np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), words.offsets),
        ).to_binary()


def _decode_utf8(words: pa.BinaryArray) -> pa.StringArray:
    """Decode words as UTF-8, substituting the replacement character for invalid bytes."""
    try:
        return words.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([word.decode(errors="replace") for word in words.to_pylist()])


def _is_word_boundary(data: np.ndarray) -> np.ndarray:
    """Mark offsets that no byte-level token spans: before a space followed by a letter, and at the end of a word."""
    is_alpha = between(data | 32, "a", "z")
    is_space = data == ord(" ")
    is_delimiter = (
        is_space | (data == ord("\n")) | (data == ord(".")) | (data == ord(","))
    )
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = is_space[:-1] & is_alpha[1:]
    is_boundary[1:-1] |= is_alpha[:-1] & is_delimiter[1:]
    return is_boundary


def _tokenize_batches(
    tokenizer_file: str, max_length: int, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    # Disable tokenizer threading by default, since Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    encoder = WordEncoder(tokenizer_file)
    for block in iter_blocks(batches, size=_BLOCK_BYTES):
        ids = encoder.encode(as_ragged(block["text"]))
        token_counts = ids.lengths + 1
        piece_counts = -(-token_counts // max_length)
        doc_indices = np.repeat(np.arange(len(block)), piece_counts)
        piece_indices = concat_ranges(0, piece_counts)
        ends = (
            token_counts[doc_indices]
            - (piece_counts[doc_indices] - 1 - piece_indices) * max_length
        )
        lengths = np.minimum(ends, max_length)
        yield pa.record_batch(
            {
                "doc_id": block["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids": Ragged(
                    np.insert(ids.values, ids.offsets[1:], end_id),
                    lengths_to_offsets(lengths),
                ).to_binary(),
            }
        )

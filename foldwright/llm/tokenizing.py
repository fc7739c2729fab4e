"""Batch tokenization that encodes each distinct word only once."""

import os
from collections.abc import Callable
from itertools import batched, chain, repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer, models, pre_tokenizers

from foldwright.llm.arrays import Ragged, lengths_to_offsets
from foldwright.llm.tasks import broadcast_with_worker_cache

ID_TYPE = np.dtype("<u4")
WORD_CACHE_SIZE = 500_000

Encoder = Callable[[pa.Array], Ragged]

_IDS_PER_WORD = 8


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts only at guaranteed byte-level pre-tokenizer boundaries, so token ids are unchanged.

    Splits before a space or line feed not preceded by whitespace, and before a comma or period
    preceded by an ASCII letter. Returns the pieces and the offset of each text's first piece.
    """
    data, offsets = Ragged.of_bytes(texts)
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # In UTF-8, all non-ASCII whitespace has the lead byte C2 (two-byte sequences) or E1 to E3 (three-byte).
    after_non_space = (
        (prev1 > 0x20) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    after_letter = ((prev1 | 0x20) >= ord("a")) & ((prev1 | 0x20) <= ord("z"))
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[:-1] = after_non_space & ((data == ord(" ")) | (data == ord("\n")))
    is_boundary[:-1] |= after_letter & ((data == ord(",")) | (data == ord(".")))
    is_boundary[offsets] = True
    starts = np.flatnonzero(is_boundary)
    return Ragged(data, starts).to_binary(), np.searchsorted(starts, offsets)


class CachedWordEncoder:
    """Text encoder that wraps a UTF-8 word encoder and caches the first ``capacity`` words."""

    def __init__(
        self,
        encode_words: Callable[[list[bytes]], Ragged],
        capacity: int = WORD_CACHE_SIZE,
    ) -> None:
        self._encode_words = encode_words
        self._capacity = capacity
        self._places: dict[bytes, int] = {}
        self._ids = np.zeros(0, ID_TYPE)
        self._offsets = np.zeros(1, np.int64)

    def __call__(self, texts: pa.Array) -> Ragged:
        pieces, text_starts = pretokenize(texts)
        dict_array = pieces.dictionary_encode()
        ids = self._ids_of(dict_array.dictionary.to_numpy(zero_copy_only=False)).take(
            dict_array.indices.to_numpy()
        )
        return Ragged(ids.values, ids.offsets[text_starts])

    def _ids_of(self, words: np.ndarray) -> Ragged:
        indices = np.fromiter(
            map(self._places.get, words, repeat(-1)), np.int64, len(words)
        )
        cache_misses = np.flatnonzero(indices < 0)
        new_words = words[cache_misses].tolist()
        new_ids = self._encode_words(new_words)

        # Append new ids after the cached ones. The next call overwrites them unless they are added to the cache.
        num_cached_words = len(self._places)
        num_cached_ids = self._offsets[num_cached_words]
        self._ids = _write_to_buffer(self._ids, num_cached_ids, new_ids.values)
        self._offsets = _write_to_buffer(
            self._offsets, num_cached_words, num_cached_ids + new_ids.offsets
        )
        indices[cache_misses] = num_cached_words + np.arange(len(cache_misses))
        if (
            num_cached_words < self._capacity
            and num_cached_ids < _IDS_PER_WORD * self._capacity
        ):
            self._places.update(
                zip(
                    new_words,
                    range(num_cached_words, num_cached_words + len(new_words)),
                )
            )
        return Ragged(self._ids, self._offsets).take(indices)


def _write_to_buffer(buffer: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    end = start + len(values)
    if end > len(buffer):
        buffer = np.concatenate(
            [buffer[:start], np.zeros(2 * end - start, buffer.dtype)]
        )
    buffer[start:end] = values
    return buffer


def build_library_encoder(definition: str) -> Encoder:
    """Build a full-text encoder backed by ``tokenizers``. Special tokens are neither added nor recognised."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(inputs: list, pretokenized: bool) -> Ragged:
        # One input per call keeps the library's thread pool from competing with other tasks.
        options = {"is_pretokenized": pretokenized, "add_special_tokens": False}
        ids = [
            tokenizer.encode_batch_fast([sequence], **options)[0].ids
            for sequence in inputs
        ]
        return Ragged(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            lengths_to_offsets(list(map(len, ids))),
        )

    if not _encodes_words_independently(tokenizer):
        return lambda texts: encode(texts.to_pylist(), pretokenized=False)

    vocabulary = tokenizer.get_vocab()
    token_lengths = np.zeros(max(vocabulary.values()) + 1, np.int64)
    token_lengths[list(vocabulary.values())] = list(map(len, vocabulary))

    def encode_words(words: list[bytes]) -> Ragged:
        ids = encode(
            list(map(list, batched(map(bytes.decode, words), 2048))), pretokenized=True
        ).values
        return Ragged(
            ids,
            np.searchsorted(
                lengths_to_offsets(token_lengths[ids]),
                lengths_to_offsets(list(map(len, words))),
            ),
        )

    return CachedWordEncoder(encode_words)


def _encodes_words_independently(tokenizer: Tokenizer) -> bool:
    """Return whether the tokenizer is plain byte-level BPE, where each token character represents one byte."""
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    return (
        tokenizer.normalizer is None
        and isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
        and pre_tokenizer.use_regex
        and not pre_tokenizer.add_prefix_space
        and isinstance(model, models.BPE)
        and not (
            model.dropout or model.continuing_subword_prefix or model.end_of_word_suffix
        )
        and all(
            token.special for token in tokenizer.get_added_tokens_decoder().values()
        )
        and all(
            tokenizer.token_to_id(char) is not None for char in pre_tokenizer.alphabet()
        )
    )


def broadcast_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], Encoder]:
    """Broadcast a tokenizer and return an encoder getter for tasks. The file only needs to exist on the driver."""
    return broadcast_with_worker_cache(
        spark, Path(tokenizer_path).read_text(encoding="utf-8"), build_library_encoder
    )


def get_max_token_id(tokenizer_path: str) -> int:
    return max(Tokenizer.from_file(tokenizer_path).get_vocab().values())

"""Byte-level BPE using a rank file with one ``<token in base64> <rank>`` line per token.

Pre-tokens that are already in the vocabulary are looked up with a minimal perfect hash. The rest are
merged using a heap over a linked list of bytes, in ``O(n log n)`` even if a pre-token spans the whole text.
Token IDs are packed into one binary value per text as little-endian unsigned 32-bit integers.
"""

import base64
from collections.abc import Callable
from heapq import heapify, heappop, heappush
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame

from foldwright.llm.arrays import Ragged, hash_spans, lengths_to_offsets
from foldwright.llm.perfect_hash import PerfectHash
from foldwright.llm.tasks import broadcast_with_worker_cache, add_computed_columns
from foldwright.llm.tokenizing import ID_TYPE, CachedWordEncoder

# The pre-tokenization pattern that GPT-2-style byte-level vocabularies were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


class BytePairCodec:
    def __init__(self, rank_data: bytes) -> None:
        lines = map(bytes.split, filter(None, rank_data.splitlines()))
        self._ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        if any(bytes([byte]) not in self._ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary must hold all 256 bytes")
        tokens_by_rank = {rank: token for token, rank in self._ranks.items()}
        self._tokens = pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

        token_hashes = _hash_tokens(pa.array(list(self._ranks), pa.binary()))
        self._index = PerfectHash.build(token_hashes)
        self._rank_at_slot = np.zeros(len(token_hashes), np.int64)
        self._rank_at_slot[self._index.slots(token_hashes)] = list(self._ranks.values())
        self._split = regex.compile(SPLIT_PATTERN).findall
        self._memo = CachedWordEncoder(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        return self._memo(texts)

    def decode(self, ids: Ragged) -> pa.Array:
        if (
            ids.values.max(initial=0) >= len(self._tokens)
            or (tokens := self._tokens.take(ids.values)).null_count
        ):
            raise ValueError("An id is not in the vocabulary")
        data, offsets = Ragged.of_bytes(tokens)
        return Ragged(data, offsets[ids.offsets]).to_binary()

    def _encode_words(self, words: list[bytes]) -> Ragged:
        matches = [self._split(word.decode()) for word in words]
        pre_tokens = list(map(str.encode, chain.from_iterable(matches)))
        ranks = self._whole_ranks(pa.array(pre_tokens, pa.binary())).tolist()
        ids = [
            (rank,) if rank >= 0 else self._merge(token)
            for token, rank in zip(pre_tokens, ranks)
        ]
        offsets = lengths_to_offsets(list(map(len, ids)))[
            lengths_to_offsets(list(map(len, matches)))
        ]
        return Ragged(np.fromiter(chain.from_iterable(ids), ID_TYPE), offsets)

    def _whole_ranks(self, pre_tokens: pa.Array) -> np.ndarray:
        """Return the rank of each pre-token, or -1 if it is not in the vocabulary."""
        ranks = self._rank_at_slot[self._index.slots(_hash_tokens(pre_tokens))]
        return np.where(
            pc.equal(self._tokens.take(ranks), pre_tokens).to_numpy(
                zero_copy_only=False
            ),
            ranks,
            -1,
        )

    def _merge(self, data: bytes) -> list[int]:
        """Merge adjacent pairs until none forms a token, lowest rank first and leftmost on ties."""
        get_rank, size = self._ranks.get, len(data)
        next_pos = list(range(1, size + 2))
        prev_pos = list(range(-1, size))
        heap = [
            (rank, pos, pos + 2)
            for pos in range(size - 1)
            if (rank := get_rank(data[pos : pos + 2])) is not None
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = next_pos[start]
            if next_pos[middle] != end:
                continue
            # Point the removed node at the end of the data, so its stale heap entries are skipped above.
            next_pos[start], next_pos[middle], prev_pos[end] = end, size, start
            if (
                start
                and (rank := get_rank(data[(prev_start := prev_pos[start]) : end]))
                is not None
            ):
                heappush(heap, (rank, prev_start, end))
            if (
                end < size
                and (rank := get_rank(data[start : (next_end := next_pos[end])]))
                is not None
            ):
                heappush(heap, (rank, start, next_end))
        ids, start = [], 0
        while start < size:
            end = next_pos[start]
            ids.append(get_rank(data[start:end]))
            start = end
        return ids


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    spans = Ragged.of_bytes(tokens)
    return hash_spans(spans.values, spans.offsets[:-1], spans.lengths)


def _broadcast_codec(df: DataFrame, rank_path: str) -> Callable[[], BytePairCodec]:
    return broadcast_with_worker_cache(
        df.sparkSession, Path(rank_path).read_bytes(), BytePairCodec
    )


def encode_texts(
    df: DataFrame, rank_path: str, text_column: str = "text", decode: bool = False
) -> DataFrame:
    """Add ``ids`` and ``n_tokens`` without a shuffle. If ``decode`` is set, also add the round-trip ``decoded`` bytes.

    Null and empty texts produce no IDs. Special token strings are encoded as ordinary text. Rows are
    encoded independently, so duplicates get identical results and other columns pass through unchanged.
    Added columns overwrite existing columns of the same name. Empty input produces empty output.
    """
    get_codec = _broadcast_codec(df, rank_path)

    def encode_batch(texts: pa.Array) -> list:
        ids = get_codec().encode(texts)
        return [
            ids.to_binary(),
            ids.lengths,
            *([get_codec().decode(ids)] if decode else []),
        ]

    return add_computed_columns(
        df,
        text_column,
        encode_batch,
        "ids binary, n_tokens long" + ", decoded binary" * decode,
    )


def decode_ids(df: DataFrame, rank_path: str, ids_column: str = "ids") -> DataFrame:
    """Add a ``decoded`` binary column, which may contain incomplete UTF-8 if the ID sequence was sliced.

    Null input decodes to empty bytes. An out-of-vocabulary ID raises an error.
    """
    get_codec = _broadcast_codec(df, rank_path)

    def decode_batch(packed_ids: pa.Array) -> list:
        data, offsets = Ragged.of_bytes(packed_ids)
        if (offsets % ID_TYPE.itemsize).any():
            raise ValueError("Ids must be whole 32-bit integers")
        return [
            get_codec().decode(Ragged(data.view(ID_TYPE), offsets // ID_TYPE.itemsize))
        ]

    return add_computed_columns(
        df, ids_column, decode_batch, "decoded binary", source_type="binary"
    )

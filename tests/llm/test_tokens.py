import base64
import hashlib
import zlib
from itertools import accumulate, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from foldwright.llm import jobs
from foldwright.llm.arrays import Ragged
from foldwright.llm.byte_bpe import (
    SPLIT_PATTERN,
    BytePairCodec,
    decode_ids,
    encode_texts,
)
from foldwright.llm.perfect_hash import PerfectHash
from foldwright.llm.token_store import TokenStore, write_token_store
from foldwright.llm.tokenizing import (
    ID_TYPE,
    CachedWordEncoder,
    build_library_encoder,
    resolve_tokenizer_path,
)
from foldwright.operators.frames import create_local_table
from tests import support
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, reference_token_ids

EDGE_CASE_TEXT_LISTS = st.lists(
    st.text(" \n\r\t\x1c\x85\xa0 　'.,!stdlreA1é日🙂", max_size=30), max_size=20
)


@pytest.fixture(scope="module")
def rank_path() -> str:
    return resolve_tokenizer_path(jobs.TOKEN_RANKS)


@pytest.fixture(scope="module")
def codec(rank_path) -> BytePairCodec:
    return BytePairCodec(Path(rank_path).read_bytes())


@pytest.fixture(scope="module")
def memoized_library():
    return build_library_encoder(
        Path(resolve_tokenizer_path(jobs.TOKENIZER)).read_text()
    )


@pytest.fixture(scope="module")
def expected_ids(rank_path):
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, Path(rank_path).read_bytes().splitlines())
    }
    return tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


@pytest.mark.parametrize("count", [0, 1, 2, 50_000])
def test_perfect_hash_maps_keys_to_contiguous_slots(count):
    keys = np.arange(count) * 7919 - 1000
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert 8 * len(serialized) <= 4 * count + 512


@settings(deadline=None, max_examples=300)
@given(EDGE_CASE_TEXT_LISTS)
def test_word_by_word_encoding_equals_whole_text_encoding(
    codec, memoized_library, expected_ids, texts
):
    batch = pa.array(texts, pa.string())
    for encode in (codec.encode, memoized_library):
        assert [row.tolist() for row in encode(batch).rows()] == list(
            map(expected_ids, texts)
        )
    assert codec.decode(codec.encode(batch)).to_pylist() == [
        text.encode() for text in texts
    ]


def test_encodes_new_words_when_cache_is_full():
    encoder = CachedWordEncoder(
        lambda words: Ragged.of_bytes(pa.array(words, pa.binary())), capacity=2
    )
    for text in ("one two three", "four one five", "five six two"):
        assert encoder(pa.array([text])).values.tolist() == list(text.encode())


def test_other_tokenizers_fall_back_to_whole_text_encoding():
    tokenizer_name = "word_bpe_49k.json"
    texts = [text or "" for text in EDGE_CASE_TEXTS]
    encoded = build_library_encoder(
        Path(resolve_tokenizer_path(tokenizer_name)).read_text()
    )(pa.array(texts))
    assert [row.tolist() for row in encoded.rows()] == reference_token_ids(
        texts, tokenizer_name
    )


def test_dataframe_encode_decode_round_trip(spark, tiny_dir, rank_path, expected_ids):
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(row["text"] for row in support.read_rows(tiny_dir, "documents")),
    ]
    rows = decode_ids(
        encode_texts(
            make_documents(spark, [(None, text) for text in texts]), rank_path
        ),
        rank_path,
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        assert np.frombuffer(row.ids, ID_TYPE).tolist() == expected_ids(row.text or "")
        assert (row.n_tokens, row.decoded, row.key) == (
            len(row.ids) // 4,
            (row.text or "").encode(),
            "key",
        )
    assert (
        encode_texts(make_documents(spark, []), rank_path, decode=True).collect() == []
    )


def test_decode_rejects_out_of_vocabulary_id(codec):
    with pytest.raises(ValueError, match="vocabulary"):
        codec.decode(Ragged(np.array([60_000]), np.array([0, 1])))


def test_token_store_writes_raw_ids_in_order_and_supports_key_lookup(spark, tmp_path):
    rows = [(i * 10**11 - 5, text) for i, text in enumerate(EDGE_CASE_TEXTS * 3)]
    rows += [(10**13, "again"), (10**13, "again"), (10**13, "later"), (None, "no key")]
    expected = [[*ids, 0] for ids in reference_token_ids(text for _, text in rows)]
    store_dir = tmp_path / "a store%20"
    with support.settings(spark, support.NO_BROADCAST):
        docs = make_documents(spark, rows)
        written_store = write_token_store(
            docs,
            str(store_dir),
            resolve_tokenizer_path(jobs.TOKENIZER),
            0,
            keys_per_part=2,
        )

    shards = sorted(store_dir.glob("shards/*.ids"))
    assert len(shards) > 1
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == list(chain(*expected))
    store = TokenStore.open(str(store_dir))
    n_fetchable = len(rows) - 3
    assert [store.get(doc_id).tolist() for doc_id, _ in rows[:n_fetchable]] == expected[
        :n_fetchable
    ]
    assert all(store.get(missing_key) is None for missing_key in range(200))

    keys = written_store.keys(spark).union(
        create_local_table(spark, zip(range(200)), "doc_id long")
    )
    offsets = accumulate(map(len, expected), initial=0)
    id_arrays = [np.array(ids, ID_TYPE) for ids in expected]
    expected_rows = [
        (row[0], offset, len(ids), ids.tobytes())
        for row, offset, ids in zip(rows, offsets, id_arrays)
    ]
    support.assert_same_rows(
        written_store.fetch(keys).collect(), expected_rows[:n_fetchable]
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents(spark, rows),
            str(store_dir),
            resolve_tokenizer_path(jobs.TOKENIZER),
            0,
        )


def test_empty_input_creates_empty_store(spark, tmp_path):
    store = write_token_store(
        make_documents(spark, []),
        str(tmp_path),
        resolve_tokenizer_path(jobs.TOKENIZER),
        0,
    )
    assert store.get(1) is None
    assert store.fetch(spark.range(3), "id").collect() == []


def test_token_store_job_digests_match_reference_tokenizer(spark, tiny_dir):
    docs = support.read_rows(tiny_dir, "documents")
    id_arrays = [
        np.array([*ids, 0], ID_TYPE)
        for ids in reference_token_ids(row["text"] for row in docs)
    ]
    offsets = accumulate(map(len, id_arrays), initial=0)
    expected = [
        (row["doc_id"], offset, len(ids), zlib.crc32(ids))
        for row, offset, ids in zip(docs, offsets, id_arrays)
    ]
    support.assert_same_rows(
        jobs.compute_stored_token_digests(spark, tiny_dir).collect(), expected
    )


def test_byte_pair_job_hashes_token_ids_and_decoded_bytes(spark, tiny_dir):
    rows = support.read_rows(tiny_dir, "documents")
    expected = []
    for row, ids in zip(rows, reference_token_ids(row["text"] for row in rows)):
        payloads = np.array(ids, "<u4").tobytes(), (row["text"] or "").encode()
        expected.append(
            (
                row["doc_id"],
                len(ids),
                *(hashlib.sha256(payload).hexdigest() for payload in payloads),
            )
        )
    assert sorted(jobs.compute_byte_pair_digests(spark, tiny_dir).collect()) == expected

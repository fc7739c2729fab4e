import zlib
from itertools import accumulate, groupby

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from foldwright.llm import jobs
from foldwright.llm.packing import (
    PackingConfig,
    Piece,
    pack_best_fit,
    merge_leftovers,
    pack_documents,
    explode_pieces,
)
from foldwright.llm.tokenizing import ID_TYPE, resolve_tokenizer_path
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents,
    reference_token_ids,
    random_text,
)
from tests.support import read_rows


def layout(packer, lengths: list[int], config: PackingConfig) -> list[list[int]]:
    pieces = [
        Piece(doc_id, 0, length, np.zeros(length, ID_TYPE))
        for doc_id, length in enumerate(lengths)
    ]
    return [
        [len(piece.ids) for piece in window.pieces] for window in packer(pieces, config)
    ]


def test_best_fit_picks_tightest_window_and_evicts_fullest_when_none_fits():
    no_split_config = PackingConfig(length=10, open_windows=2, max_padding=10)
    assert layout(pack_best_fit, [5, 7, 2, 6, 23], no_split_config) == [
        [7, 2],
        [10],
        [10],
        [6, 3],
        [5],
    ]


@given(st.lists(st.integers(1, 11), max_size=60), st.integers(1, 5))
def test_best_fit_matches_brute_force(lengths, open_windows):
    windows, emitted = [], []
    for length in lengths:
        candidates = [window for window in windows if sum(window) + length <= 12]
        if not candidates and len(windows) == open_windows:
            emitted.append(windows.pop(windows.index(max(windows, key=sum))))
        best_window = [
            *(
                windows.pop(windows.index(max(candidates, key=sum)))
                if candidates
                else []
            ),
            length,
        ]
        (emitted if sum(best_window) == 12 else windows).append(best_window)
    assert layout(
        pack_best_fit, lengths, PackingConfig(12, open_windows, 12)
    ) == emitted + sorted(windows, key=lambda w: -sum(w))


def test_evicted_window_is_filled_when_padding_exceeds_limit():
    assert layout(
        pack_best_fit,
        [6, 7, 8],
        PackingConfig(length=10, open_windows=2, max_padding=2),
    ) == [[7, 3], [6], [5]]


def test_merge_leftovers_leaves_at_most_one_underfilled_window():
    assert layout(
        merge_leftovers, [6, 7, 6, 3], PackingConfig(length=10, max_padding=0)
    ) == [[7, 3], [6, 4], [2]]


def test_multilevel_merge_packs_every_token_exactly_once(spark):
    rows = [
        *enumerate(
            [*EDGE_CASE_TEXTS, *(random_text(seed, seed % 23) for seed in range(150))]
        ),
        (None, "no id"),
        (3, "x"),
    ]
    config = PackingConfig(length=48, open_windows=3, max_padding=1, merge_width=2)
    sequences = pack_documents(
        make_documents(spark, rows, 7),
        resolve_tokenizer_path(jobs.TOKENIZER),
        1,
        config,
    )

    expected = [
        (row[0], *indexed_token)
        for row, ids in zip(rows, reference_token_ids(t for _, t in rows))
        for indexed_token in enumerate([*ids, 1])
    ]
    pieces = explode_pieces(sequences).collect()
    actual = [
        (p.doc_id, *indexed_token)
        for p in pieces
        for indexed_token in enumerate(np.frombuffer(p.ids, ID_TYPE).tolist(), p.start)
    ]
    assert sorted(actual, key=str) == sorted(expected, key=str)

    packed = sequences.collect()
    assert len({row.sequence_id for row in packed}) == len(packed)
    assert sum(row.n_tokens < 47 for row in packed) <= 1
    assert all(
        row.padding == (0 if row.n_tokens.bit_count() == 1 else 48 - row.n_tokens) >= 0
        for row in packed
    )


def test_empty_input_returns_no_sequences(spark):
    assert (
        pack_documents(
            make_documents(spark, []), resolve_tokenizer_path(jobs.TOKENIZER), 1
        ).collect()
        == []
    )


def test_job_packs_every_document_with_bounded_padding(spark, tiny_dir):
    docs = read_rows(tiny_dir, "documents")
    ids_by_doc = {
        row["doc_id"]: [*ids, 1]
        for row, ids in zip(docs, reference_token_ids(row["text"] for row in docs))
    }
    pieces = sorted(
        jobs.pack_training_sequences(spark, tiny_dir).collect(),
        key=lambda p: (p.sequence_id, p.offset),
    )
    for piece in pieces:
        sequence = np.array(ids_by_doc[piece.doc_id], ID_TYPE)
        assert (piece.doc_tokens, piece.ids_crc32) == (
            len(sequence),
            zlib.crc32(sequence[piece.start :][: piece.length]),
        )
    sequences = [
        list(group) for _, group in groupby(pieces, lambda piece: piece.sequence_id)
    ]
    for sequence in sequences:
        *offsets, total = accumulate((piece.length for piece in sequence), initial=0)
        assert [piece.offset for piece in sequence] == offsets and total <= 2048
    n_tokens = sum(map(len, ids_by_doc.values()))
    assert sum(piece.length for piece in pieces) == n_tokens
    assert (len(sequences) - 1) * 2040 <= n_tokens

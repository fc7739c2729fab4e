import numpy as np

import corpus_pipeline
from foldwright.llm import jobs
from foldwright.llm.packing import explode_pieces
from foldwright.llm.tables import write_table
from foldwright.llm.tokenizing import ID_TYPE
from foldwright.operators.frames import create_local_table
from tests.llm.support import (
    reference_token_ids,
    random_text,
    with_clashing_columns,
    with_words_replaced,
)

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def packed_ids(sequences) -> dict[int, list[int]]:
    ids_by_doc = {}
    for piece in sorted(
        explode_pieces(sequences).collect(), key=lambda piece: piece.start
    ):
        ids_by_doc.setdefault(piece.doc_id, []).extend(
            np.frombuffer(piece.ids, ID_TYPE).tolist()
        )
    return ids_by_doc


def test_each_stage_removes_only_targeted_content(spark, data_dir, tmp_path):
    base_text = random_text(1, 400)
    footer = "A footer that many documents carry"
    # Synthetic abusive text, built from words that the sample labels mark as toxic.
    toxic_text = "You stupid idiot, a worthless pathetic loser and a moron."
    texts = [
        base_text,
        with_words_replaced(base_text, 3, 1),
        base_text,
        toxic_text,
        f"{random_text(2, 50)}\n{footer}",
        f"own\n{footer}!",
    ]
    rows = [
        (doc_id, text, None, None, len(text or ""))
        for doc_id, text in enumerate([*texts, None, ""])
    ]
    docs = with_clashing_columns(
        create_local_table(spark, rows, DOCUMENT_SCHEMA)
    ).selectExpr("*", "1 AS score", "2 AS n_near_lines")

    rows_by_stage = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = write_table(stage(spark, docs, data_dir), f"{tmp_path}/{name}")
        assert result.dtypes == docs.dtypes
        docs, rows_by_stage[name] = result, {
            row.doc_id: row for row in result.collect()
        }
    assert [sorted(set(range(8)) - set(ids)) for ids in rows_by_stage.values()] == [
        [3],
        [2, 3],
        [1, 2, 3],
    ]
    cleaned_row = rows_by_stage["near_dedup"][5]
    assert (
        cleaned_row.text,
        cleaned_row.n_chars,
        cleaned_row.score,
        cleaned_row.n_near_lines,
    ) == ("own", 3, 1, 2)
    assert sorted(
        packed_ids(corpus_pipeline.pack_sequences(spark, docs, data_dir))
    ) == [0, 4, 5, 6, 7]


def test_drops_near_duplicate_even_after_shared_lines_are_removed(spark, tmp_path):
    lines = [random_text(seed, 40) for seed in range(20)]
    texts = [
        "\n".join(lines),
        "\n".join([*lines[:-1], random_text(99, 40)]),
        f"{random_text(50, 60_000)}\n{lines[0]}",
    ]
    docs = create_local_table(
        spark,
        [(n, texts[n], None, None, len(texts[n])) for n in (0, 1, 2, 2)],
        DOCUMENT_SCHEMA,
    )
    docs = write_table(docs, f"{tmp_path}/documents.parquet")
    cleaned_df = write_table(
        corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path)),
        f"{tmp_path}/lines",
    )
    assert cleaned_df.where("doc_id = 1").first().text == random_text(99, 40)
    deduplicated_df = corpus_pipeline.remove_near_duplicates(
        spark, cleaned_df, str(tmp_path)
    )
    assert sorted(row[:2] for row in deduplicated_df.collect()) == [
        (0, texts[0]),
        (2, random_text(50, 60_000)),
    ]


def test_pipeline_packs_exactly_the_retained_documents(spark, tiny_dir, tmp_path):
    sequences = corpus_pipeline.run_pipeline(spark, tiny_dir, str(tmp_path))
    retained_rows = spark.read.parquet(f"{tmp_path}/near_dedup").collect()
    assert (
        0.7
        < len(retained_rows) / jobs.read_table(spark, tiny_dir, "documents").count()
        < 1
    )
    expected = {
        row.doc_id: [*ids, 1]
        for row, ids in zip(
            retained_rows, reference_token_ids(row.text for row in retained_rows)
        )
    }
    assert packed_ids(sequences) == expected


def test_all_stages_handle_empty_input(spark, tiny_dir, tmp_path):
    docs = create_local_table(spark, [], DOCUMENT_SCHEMA)
    for name, stage in corpus_pipeline.STAGES:
        docs = write_table(stage(spark, docs, tiny_dir), f"{tmp_path}/{name}")
        assert docs.isEmpty()

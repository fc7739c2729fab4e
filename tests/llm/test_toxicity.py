import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from foldwright.llm import jobs, toxicity
from foldwright.llm.factorization_machine import FactorizationMachine
from foldwright.llm.toxicity import TrainingConfig, fit_toxicity, score_toxicity
from foldwright.operators.frames import create_local_table
from tests.llm.support import EDGE_CASE_TEXTS, make_documents, random_text
from tests.support import read_rows

LABEL_SCHEMA = "doc_id long, toxic int"


def test_factorization_machine_sums_all_pairwise_interactions():
    rng = np.random.default_rng(0)
    weights = rng.normal(size=5)
    factors = rng.normal(size=(5, 3))
    x = rng.normal(size=5)
    interactions = sum(
        factors[i] @ factors[j] * x[i] * x[j] for i, j in combinations(range(5), 2)
    )
    model = FactorizationMachine(np.array(1.0), weights, factors)
    assert model.log_odds(x[None]) == pytest.approx(1 + weights @ x + interactions)


def test_learns_term_interactions_that_linear_model_misses(spark):
    # Synthetic XOR data: each word appears in one toxic and one clean pair, so no word is predictive alone.
    pairs = {
        "rotten martians": 1,
        "rotten apples": 0,
        "peel martians": 0,
        "peel apples": 1,
    }
    texts = [
        (n, f"{random_text(n, 20, 200)} {list(pairs)[n % 4]}") for n in range(1200)
    ]
    labels = create_local_table(
        spark, [(n, list(pairs.values())[n % 4]) for n in range(900)], LABEL_SCHEMA
    )

    def compute_accuracy(config: TrainingConfig) -> float:
        scored = score_toxicity(
            make_documents(spark, texts[900:]),
            fit_toxicity(make_documents(spark, texts), labels, config),
        )
        return np.mean(
            [
                (row.score >= 0.5) == list(pairs.values())[row.doc_id % 4]
                for row in scored.collect()
            ]
        )

    assert compute_accuracy(TrainingConfig()) >= 0.95
    assert compute_accuracy(TrainingConfig(rank=0)) <= 0.65


def test_learns_mid_frequency_term_interactions_in_large_vocabulary(spark):
    # Synthetic data: the paired words are not predictive alone, and each is rarer than 150 filler words.
    pairs = ["rotten martians", "rotten apples", "peel apples", "peel martians"]
    suffixes = [
        pairs[n % 4] if n % 24 < 4 or n >= 4800 else ["dolt", ""][n % 2]
        for n in range(5200)
    ]
    texts = [
        (n, f"{random_text(n, 20, 150)} {random_text(n + 5200, 10, 50_000)} {suffix}")
        for n, suffix in enumerate(suffixes)
    ]
    model = fit_toxicity(
        make_documents(spark, texts),
        create_local_table(spark, [(n, 1 - n % 2) for n in range(4800)], LABEL_SCHEMA),
    )
    scored = score_toxicity(make_documents(spark, texts[4800:]), model).collect()
    assert (
        np.mean([(row.score >= 0.5) == (row.doc_id % 2 == 0) for row in scored]) >= 0.95
    )


def test_trains_on_all_examples_when_collected_in_batches(spark, monkeypatch):
    monkeypatch.setattr(toxicity, "_INPUTS_AT_ONCE", 30)
    docs = make_documents(spark, [(n, f"w{n}") for n in range(40)])
    model = fit_toxicity(
        docs,
        create_local_table(spark, [(n, n % 2) for n in range(40)], LABEL_SCHEMA),
        TrainingConfig(steps=1),
    )
    assert len(model.terms) == 120 and model.machine.weights.all()


def test_holdout_has_high_recall_and_low_false_positive_rate(spark, data_dir):
    dataset_dir = data_dir.replace("sf0.01", "sf0.1")
    labels = {row["doc_id"]: row["toxic"] for row in read_rows(dataset_dir, "labels")}
    rows = jobs.compute_toxicity_scores(spark, dataset_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    positive_rates = [
        np.mean([r.predicted for r in rows if r.held_out and labels.get(r.doc_id) == y])
        for y in (0, 1)
    ]
    assert positive_rates[0] <= 0.005 and positive_rates[1] >= 0.9


def test_handles_edge_case_texts_and_labels(spark):
    rows = [
        (n, f"{random_text(n, 30, 300)} {'dolt DOLTS!' * (n % 2)}") for n in range(200)
    ]
    edge_case_rows = [(None, text) for text in EDGE_CASE_TEXTS] + [
        (200, None),
        (201, ""),
        (1, rows[1][1]),
    ]
    labels = [(n, n % 2) for n in range(201)] + [(None, 1), (5, None), (6, 7), (1, 1)]
    model = fit_toxicity(
        make_documents(spark, rows + edge_case_rows),
        create_local_table(spark, labels, LABEL_SCHEMA),
    )

    long_rows = [
        (300, random_text(1, 5000, 300)),
        (301, random_text(1, 5000, 300) + " dolt" * 60),
    ]
    scores = score_toxicity(
        make_documents(spark, edge_case_rows + long_rows), model
    ).collect()
    assert len(scores) == len(edge_case_rows + long_rows) and all(
        row.key == "key" for row in scores
    )
    assert {row.doc_id for row in scores if row.score >= 0.7} == {1, 301}


def test_handles_empty_labels_and_documents(spark):
    model = fit_toxicity(
        make_documents(spark, []), create_local_table(spark, [], LABEL_SCHEMA)
    )
    docs = make_documents(spark, [(1, "text"), (2, None)])
    assert [row.score for row in score_toxicity(docs, model).collect()] == [0.5] * 2
    assert score_toxicity(make_documents(spark, []), model).collect() == []


def test_trains_on_longest_text_per_doc_id(spark):
    rows = [(n, f"{random_text(n, 30, 300)} {'dolt' * (n % 2)}") for n in range(60)]
    labels = create_local_table(spark, [(n, n % 2) for n in range(60)], LABEL_SCHEMA)
    with_stubs = (
        [(n, "page moved") for n in range(60)] + rows + [(n, None) for n in range(60)]
    )
    expected, actual = (
        fit_toxicity(make_documents(spark, texts), labels)
        for texts in (rows, with_stubs)
    )
    assert actual.terms.tolist() == expected.terms.tolist()
    assert actual.machine.weights == pytest.approx(expected.machine.weights)


def test_examples_are_collected_once_and_spilled_to_disk(spark, monkeypatch):
    docs = make_documents(spark, [(n, random_text(n, 300, 50_000)) for n in range(60)])
    batch_stats = []
    retained_bytes = []
    to_arrow = type(docs).toArrow
    fit = toxicity.fit_machine

    def spy_to_arrow(df):
        batch = to_arrow(df)
        if "counts" in batch.column_names:
            batch_stats.append((len(batch), batch.nbytes))
        return batch

    def spy_fit(*args):
        machine = fit(*args)
        retained_bytes.append(pa.total_allocated_bytes() - baseline_bytes)
        return machine

    monkeypatch.setattr(toxicity, "_INPUTS_AT_ONCE", 20_000)
    monkeypatch.setattr(toxicity, "fit_machine", spy_fit)
    monkeypatch.setattr(type(docs), "toArrow", spy_to_arrow)
    baseline_bytes = pa.total_allocated_bytes()
    model = fit_toxicity(
        docs,
        create_local_table(spark, [(n, n % 2) for n in range(60)], LABEL_SCHEMA),
        TrainingConfig(steps=1),
    )
    row_counts, batch_bytes = zip(*batch_stats)
    assert len(row_counts) > 1 and sum(row_counts) == 60
    term_stats_bytes = 21 * len(model.terms)
    assert retained_bytes[0] - term_stats_bytes < min(batch_bytes) / 2

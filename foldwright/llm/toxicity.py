"""Toxicity scoring with a factorization machine over hashed terms.

The model learns pairwise interactions as well as per-term weights, so it can distinguish an insult
aimed at a group from either word alone. A text's terms are its words plus their four- and six-byte
prefixes, which lets the model generalise across inflections. Terms are hashed into a fixed number
of buckets, and each bucket seen in training gets a weight and latent factors.
"""

import math
import mmap
import tempfile
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    explode,
    lit,
    log,
    pmod,
    struct,
    xxhash64,
)

from foldwright.hashing import mix
from foldwright.llm.arrays import Ragged
from foldwright.llm.factorization_machine import (
    FactorizationMachine,
    SparseRows,
    fit_machine,
)
from foldwright.llm.tables import column, scratch_tables, text_or_empty
from foldwright.llm.tasks import broadcast_with_worker_cache, add_computed_columns
from foldwright.llm.words import split_terms

HASH_BITS = 20

_STEM_BYTES = (4, 6)
_TERMS_PER_WORD = 1 + len(_STEM_BYTES)
_LENGTH_POWER = 0.25
_SIGNIFICANCE_THRESHOLD = 5.0
# Document frequency at which a term gets half the factor scale. Rarer terms get less to limit overfitting.
_HALF_SCALE_DOCUMENTS = 20
_BATCH_ROWS = 256
_INPUTS_AT_ONCE = 2**22


@dataclass(frozen=True)
class TrainingConfig:
    """Training limits and hyperparameters.

    Up to ``max_rows`` labelled documents are sampled by id hash, and all of their terms are used.
    The learning rate decays to zero over whole epochs: at least ``passes``, and enough to cover
    ``steps`` batches. Every sampled document is therefore seen equally often, regardless of sample size.
    """

    max_rows: int = 20_000
    rank: int = 8
    steps: int = 400
    passes: int = 4
    weight_scale: float = 12.0
    factor_scale: float = 0.25


class ToxicityModel(NamedTuple):
    terms: np.ndarray
    machine: FactorizationMachine


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train a toxicity model using only the full texts of documents labelled 0 or 1 in ``labels``.

    Null ids and other label values are ignored. An id with conflicting labels is treated as toxic,
    and duplicate ids keep the text with the most words. With no labelled documents, every score
    is 0.5.
    """
    id_labels = labels.select(
        column(id_column).alias("id"),
        column(label_column).try_cast("int").alias("label"),
    )
    id_labels = (
        id_labels.where("id IS NOT NULL AND label IN (0, 1)")
        .groupBy("id")
        .agg(F.max("label").alias("label"))
    )
    sampled = broadcast(id_labels.orderBy(xxhash64("id"), "id").limit(config.max_rows))
    texts = docs.select(
        column(id_column).alias("id"), text_or_empty(text_column).alias("text")
    ).join(sampled, "id")

    with scratch_tables(docs.sparkSession) as write_scratch:
        term_counts = add_computed_columns(
            texts,
            "text",
            _count_terms,
            "terms array<int>, counts array<int>, words long",
        )
        deduped = term_counts.groupBy("id", "label").agg(
            F.max(struct("words", "terms", "counts")).alias("text")
        )
        examples = write_scratch(deduped.select("id", "label", "text.*"))
        total_count, toxic_count = examples.selectExpr(
            "count(*) + 2", "coalesce(sum(label), 0) + 1"
        ).first()
        terms, doc_freqs, term_weights = _compute_term_weights(
            examples, toxic_count / total_count
        )
        num_chunks = max(1, math.ceil(doc_freqs.sum() / _INPUTS_AT_ONCE))
        examples = examples.withColumn("draw", xxhash64("id")).withColumn(
            "part", pmod("draw", lit(num_chunks))
        )
        chunks = [
            _spill_to_disk(examples.where(f"part = {chunk_id}"))
            for chunk_id in range(num_chunks)
        ]
        epoch_steps = sum(math.ceil(len(chunk) / _BATCH_ROWS) for chunk in chunks)
        machine = fit_machine(
            _iter_training_batches(chunks, _TermIndexer(terms)),
            math.log(toxic_count / (total_count - toxic_count)),
            doc_freqs,
            config.weight_scale * term_weights,
            config.factor_scale * doc_freqs / (doc_freqs + _HALF_SCALE_DOCUMENTS),
            config.rank,
            (
                epoch_steps * max(config.passes, math.ceil(config.steps / epoch_steps))
                if len(terms)
                else 0
            ),
        )
    _release_memory()
    return ToxicityModel(terms, machine)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a column with the toxicity probability of each full text, without a shuffle.

    Null and empty texts are scored as texts with no known terms. Duplicate rows get the same score.
    An existing ``score_column`` is overwritten, and empty input produces empty output.
    """

    def build_model(arrays: tuple) -> tuple[_TermIndexer, FactorizationMachine]:
        return _TermIndexer(arrays[0]), FactorizationMachine(*arrays[1:])

    get_model = broadcast_with_worker_cache(
        docs.sparkSession, (model.terms, *model.machine), build_model
    )

    def score_batch(texts: pa.Array) -> list:
        (indexer, machine), terms = get_model(), _hash_terms(texts)
        indices, counts = indexer(terms).distinct()
        features = _normalise_term_counts(
            counts, terms.lengths[indices.owners()] // _TERMS_PER_WORD
        )
        return [machine.probabilities(SparseRows(indices, features))]

    return add_computed_columns(
        docs, text_column, score_batch, f"`{score_column}` double"
    )


class _TermIndexer:
    """Maps hashed terms to feature indices, dropping unknown terms. The lookup table is built lazily."""

    def __init__(self, terms: np.ndarray) -> None:
        self._terms, self._table = terms, None

    def __call__(self, hashed_terms: Ragged) -> Ragged:
        if self._table is None:
            self._table = np.zeros(2**HASH_BITS, np.int32)
            self._table[self._terms] = np.arange(len(self._terms)) + 1
        indices = self._table[hashed_terms.values] - 1
        return Ragged(indices, hashed_terms.offsets).where(indices >= 0)


def _hash_terms(texts: pa.Array) -> Ragged:
    words = split_terms(texts)
    stems = [mix(words.hashes(length).values, length) for length in _STEM_BYTES]
    terms = [
        (hashes >> np.uint64(64 - HASH_BITS)).astype(np.int32)
        for hashes in (words.hashes().values, *stems)
    ]
    return Ragged(np.column_stack(terms).ravel(), _TERMS_PER_WORD * words.offsets)


def _normalise_term_counts(counts: np.ndarray, num_words: np.ndarray) -> np.ndarray:
    """Partially normalise by length, so long texts neither dilute a few insults nor accumulate chance matches."""
    return np.sqrt(counts) / num_words**_LENGTH_POWER


def _count_terms(texts: pa.Array) -> list:
    hashed_terms = _hash_terms(texts)
    terms, counts = hashed_terms.distinct()
    counts = Ragged(counts.astype(np.int32), terms.offsets)
    return [
        terms.to_lists(),
        counts.to_lists(),
        hashed_terms.lengths // _TERMS_PER_WORD,
    ]


def _compute_term_weights(examples: DataFrame, base_rate: float) -> list[np.ndarray]:
    """Return all terms, their document frequencies, and their absolute log odds ratios weighted by significance."""
    terms = examples.select("label", explode("terms").alias("term")).groupBy("term")
    counts = terms.agg(count("*").alias("seen"), F.sum("label").alias("toxic"))
    rate = (col("toxic") + 2 * base_rate) / (col("seen") + 2)
    kl_score = col("seen") * (
        rate * log(rate / base_rate) + (1 - rate) * log((1 - rate) / (1 - base_rate))
    )
    effect_size = F.abs(log(rate / (1 - rate) * (1 - base_rate) / base_rate))
    weights = counts.select(
        "term",
        "seen",
        (effect_size * kl_score / (kl_score + _SIGNIFICANCE_THRESHOLD)).alias(
            "evidence"
        ),
    )
    return [values.to_numpy() for values in weights.toArrow().sort_by("term").columns]


def _spill_to_disk(examples: DataFrame) -> pa.Table:
    """Collect rows once into a memory-mapped local temporary file that is released with the returned table."""
    with tempfile.TemporaryFile() as file:
        table = examples.toArrow().combine_chunks()
        with pa.ipc.new_stream(file, table.schema) as writer:
            writer.write_table(table)
        file.flush()
        del table
        _release_memory()
        return pa.ipc.open_stream(
            pa.py_buffer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        ).read_all()


def _release_memory() -> None:
    """Return unused memory to the OS. The allocators would otherwise retain it across later jobs."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def _iter_training_batches(
    chunks: list[pa.Table], indexer: _TermIndexer
) -> Iterator[tuple[SparseRows, np.ndarray]]:
    """Yield shuffled mini-batches and their labels, cycling through the chunks indefinitely."""
    rng = np.random.default_rng(0)

    # Compute features per batch, since they use far more memory than the raw counts.
    def build_batch(rows: pa.Table) -> tuple[SparseRows, np.ndarray]:
        terms, counts = (
            Ragged.of_lists(rows[name].combine_chunks()) for name in ("terms", "counts")
        )
        features = _normalise_term_counts(
            counts.values, rows["words"].to_numpy()[terms.owners()]
        )
        return (
            SparseRows(indexer(terms), features.astype(np.float32)),
            rows["label"].to_numpy(),
        )

    while True:
        for chunk in filter(len, chunks):
            shuffled_indices = np.argsort(chunk["draw"].to_numpy())[
                rng.permutation(len(chunk))
            ]
            for batch_indices in np.array_split(
                shuffled_indices, math.ceil(len(chunk) / _BATCH_ROWS)
            ):
                yield build_batch(chunk.take(batch_indices))

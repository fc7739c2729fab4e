"""Build training sequences from raw documents: toxicity filtering, line and near-duplicate removal, then packing.

Each stage takes a session, the previous stage's output, and the data directory. All stages except
the last preserve their input columns, including extra ones, regardless of column names or nulls.
Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, regexp_extract, struct, when

from foldwright.llm import jobs
from foldwright.llm.line_duplicates import drop_duplicate_lines
from foldwright.llm.near_duplicates import drop_near_duplicates, mark_near_duplicates
from foldwright.llm.packing import pack_documents
from foldwright.llm.tables import scratch_tables, unused_column_name, write_table
from foldwright.llm.tokenizing import resolve_tokenizer_path
from foldwright.llm.toxicity import score_toxicity
from foldwright.operators.frames import spread
from foldwright.workspace import new_checkpoint_path

MAX_EXACT_MATCH_LENGTH = 9


def remove_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents with a toxicity score below 0.7, using a model trained on the labelled documents in ``sf_dir``.

    Null and empty texts score the same as text with no known terms. Duplicate rows are all kept or all dropped.
    """
    score_col = unused_column_name(docs)
    scored = score_toxicity(
        spread(docs, "doc_id"),
        jobs.train_toxicity_model(spark, sf_dir),
        score_column=score_col,
    )
    return scored.where(col(score_col) < jobs.TOXICITY_THRESHOLD).drop(score_col)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines within edit distance 1, keeping the first occurrence, and update ``n_chars``.

    Two lines both under 10 characters must match exactly, since one edit gives a different word or number.
    A document is dropped if all of its lines are removed. Texts that were already null, empty or blank
    are kept. Duplicate rows are cleaned identically.
    """
    texts = docs.select("doc_id", "text", struct("*").alias("original"))
    cleaned = drop_duplicate_lines(texts, min_untouched=MAX_EXACT_MATCH_LENGTH)
    is_changed = col("n_exact_lines") + col("n_near_lines") > 0
    updated = col("original").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated = updated.withField(
            "n_chars",
            when(is_changed, length("text")).otherwise(col("original.n_chars")),
        )
    return (
        cleaned.where(~is_changed | col("text").rlike(r"\S"))
        .select(updated.alias("row"))
        .select("row.*")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (80% similarity on five-word shingles).

    Line deduplication has already removed shared lines, so documents are first clustered on their source
    text in ``sf_dir``, provided it contains their first remaining line. The rest are then clustered on
    their current text. Texts without words are not clustered and are kept. Duplicate rows are reduced to one.
    """
    first_lines = (
        docs.select("doc_id", regexp_extract("text", r"\S.*", 0).alias("line"))
        .where("line != ''")
        .distinct()
    )
    source_docs = (
        jobs.read_table(spark, sf_dir, "documents")
        .select("doc_id", "text")
        .join(first_lines, "doc_id")
    )
    with scratch_tables(spark) as write_scratch:
        clusters = mark_near_duplicates(
            write_scratch(source_docs.where("contains(text, line)").drop("line"))
        )
    duplicate_ids = clusters.where("doc_id != component_id").select("doc_id").distinct()
    return drop_near_duplicates(
        docs.join(duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences of 2,048 token ids, each with its ``pieces`` and ``doc_ids``.

    Every row is packed; null or empty text yields only the end token. Other columns are dropped.
    """
    sequences = pack_documents(
        docs, resolve_tokenizer_path(jobs.TOKENIZER), jobs.PACKING_END_ID
    )
    return sequences.withColumn("doc_ids", col("pieces.doc_id"))


STAGES = [
    ("toxicity", remove_toxic_documents),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("packing", pack_sequences),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, checkpointing each result as Parquet under ``output``."""
    output = output or new_checkpoint_path(spark, "corpus")
    docs = jobs.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{output}/{name}")
    return docs

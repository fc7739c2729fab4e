"""Prebuilt corpus jobs over the ``documents``, ``labels``, ``pages`` and ``embeddings`` tables in a directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha1, sha2, when

from foldwright.errors import DatasetError
from foldwright.llm.byte_bpe import encode_texts
from foldwright.llm.embedding_duplicates import mark_near_duplicate_vectors
from foldwright.llm.html_extraction import extract_main_text, fit_content_model
from foldwright.llm.line_duplicates import drop_duplicate_lines
from foldwright.llm.near_duplicates import SimilarityConfig, mark_near_duplicates
from foldwright.llm.packing import pack_documents, explode_pieces
from foldwright.llm.page_labels import generate_labelled_pages
from foldwright.llm.tables import write_table
from foldwright.llm.token_store import write_token_store
from foldwright.llm.tokenizing import resolve_tokenizer_path
from foldwright.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from foldwright.llm.url_filter import ALLOW, BLOCK, extract_alias_links, apply_url_rules
from foldwright.llm.warc import (
    normalise_archives,
    read_index,
    read_records,
    resolve_revisits,
    write_archives,
)
from foldwright.operators.frames import create_local_table, spread
from foldwright.sources.files import HadoopFileSystem
from foldwright.workspace import new_checkpoint_path

TOKENIZER = "byte_bpe_50k.json"
TOKEN_RANKS = "byte_bpe_50k.tiktoken"
STORE_END_ID = 0
PACKING_END_ID = 1
TOXICITY_THRESHOLD = 0.7

URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(
        read_table(spark, data_dir, "documents").select("doc_id", "text"), "doc_id"
    )


def find_near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by word bigrams and flag the document to keep in each group."""
    return mark_near_duplicates(
        read_texts(spark, data_dir), SimilarityConfig(shingle_words=2)
    )


def compute_stored_token_digests(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all documents to a token store, then fetch each through the index and checksum its token ids.

    Document ids should be unique. Every row is stored, but a null id cannot be fetched and a
    duplicate id is fetched only once.
    """
    store_dir = output or new_checkpoint_path(spark, "token-store")
    store = write_token_store(
        read_table(spark, data_dir, "documents"),
        store_dir,
        resolve_tokenizer_path(TOKENIZER),
        STORE_END_ID,
    )
    return store.fetch(store.keys(spark)).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def classify_page_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page based on its URL and the alias URLs declared in its markup."""
    pages = read_table(spark, data_dir, "pages")
    rules = create_local_table(
        spark, URL_RULES, "action string, host string, path string"
    )
    return apply_url_rules(
        pages.select("page_id", "url"), rules, extract_alias_links(pages)
    ).drop("url")


def find_embedding_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's near-duplicate links and group within its label, and whether to keep it."""
    return mark_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), label_column="label"
    )


def extract_article_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's article text using a model trained on automatically labelled pages."""
    pages = read_table(spark, data_dir, "pages")
    extracted = extract_main_text(
        spread(pages, "page_id"), fit_content_model(generate_labelled_pages(pages))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def deduplicate_document_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines within one edit of an earlier line and count the removals per document."""
    cleaned = drop_duplicate_lines(read_texts(spark, data_dir))
    return cleaned.withColumn("n_chars", length("text").cast("long"))


def compute_byte_pair_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning digests of its token ids and decoded bytes."""
    encoded = encode_texts(
        read_texts(spark, data_dir), resolve_tokenizer_path(TOKEN_RANKS), decode=True
    )
    digests = [sha2(name, 256).alias(f"{name}_sha256") for name in ("ids", "decoded")]
    return encoded.select("doc_id", "n_tokens", *digests)


def is_held_out() -> Column:
    """Return a predicate for the third of documents held out to evaluate the toxicity model."""
    return coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    return fit_toxicity(
        read_texts(spark, data_dir),
        read_table(spark, data_dir, "labels").where(~is_held_out()),
    )


def compute_toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, and whether its label was held out of training."""
    scored = score_toxicity(
        read_texts(spark, data_dir), train_toxicity_model(spark, data_dir)
    )
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def pack_training_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into training sequences and return the sequence and offset of each piece."""
    pieces = explode_pieces(
        pack_documents(
            read_texts(spark, data_dir),
            resolve_tokenizer_path(TOKENIZER),
            PACKING_END_ID,
        )
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def archive_pages(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all pages to seekable archives in ``<output>/archives``, read them back and return record metadata."""
    output = output or new_checkpoint_path(spark, "web-archive")
    archive_dir = f"{output}/archives"
    with HadoopFileSystem(spark).staging(output) as staging_dir:
        # The staged archives are decompressed immediately, so use the fastest compression level.
        staged_archives = write_archives(
            read_table(spark, data_dir, "pages"), staging_dir, level=1
        )
        if (
            corrupt_archive := normalise_archives(staged_archives, archive_dir)
            .where("error IS NOT NULL")
            .head()
        ):
            raise DatasetError(f"{corrupt_archive.source}: {corrupt_archive.error}")
    payload_columns = {
        "payload_bytes": length("payload").cast("long"),
        "payload_digest": sha1("payload"),
    }
    records = read_records(read_index(spark, archive_dir), archive_dir).withColumns(
        payload_columns
    )
    metadata = records.select(
        "page_id", "record_id", "record_type", "refers_to", *payload_columns
    )
    return resolve_revisits(
        write_table(metadata, f"{output}/records"), "page_id", *payload_columns
    ).select(
        "page_id",
        *(f"original.{name}" for name in payload_columns),
        "record_type",
        when(col("refers_to").isNotNull(), col("original.page_id")).alias("refers_to"),
    )

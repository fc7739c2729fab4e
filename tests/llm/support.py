"""Synthetic text data and reference implementations for testing the corpus operators."""

import random
import re
from collections.abc import Hashable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from foldwright.llm.jobs import TOKENIZER
from foldwright.llm.tokenizing import resolve_tokenizer_path
from foldwright.operators.frames import create_local_table

# Synthetic edge cases for tokenizers and word splitters.
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n",
    "x",
    "It's they'll we've  two  spaces \n\n and\ttabs ,. end.,",
    "no  break  　\n wide\u0085 \x1c\x1f \x00 zero",
    "Ünïcödé Привет, мир. 日本語のテキスト 🙂🙂 é.",
    "<|endoftext|> 1234567890 3.14,15",
    "ab" * 3000,
)

_CLASHING_NAMES = "key _held0 _held1 node size line place first id label rule url_ tile component original".split()


def make_documents(
    spark: SparkSession, rows: Iterable[Sequence], num_partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame with extra columns whose names collide with the operators' internal columns."""
    return with_clashing_columns(
        create_local_table(spark, rows, "doc_id long, text string").repartition(
            num_partitions
        )
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(name) for name in _CLASHING_NAMES if name not in df.columns}
    )


def random_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    )


def with_words_replaced(text: str, count: int, seed: int) -> str:
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), count):
        words[index] = f"new{seed}x{index}"
    return " ".join(words)


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return (
        {
            tuple(words[start : start + size])
            for start in range(max(len(words) - size + 1, 1))
        }
        if words
        else set()
    )


def least_reachable(nodes: Iterable[Hashable], edges: Sequence[tuple]) -> dict:
    component_ids = {node: node for node in nodes}
    while unmerged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unmerged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def reference_token_ids(
    texts: Iterable[str | None], tokenizer_name: str = TOKENIZER
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]

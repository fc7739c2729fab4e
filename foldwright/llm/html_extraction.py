"""Main text extraction from web pages, using a tree-structured model trained on labelled pages."""

from collections.abc import Iterator, Mapping
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from foldwright.llm.arrays import Ragged, lengths_to_offsets
from foldwright.llm.dom import (
    FEATURES_PER_NODE,
    Node,
    extract_node_features,
    parse_page,
)
from foldwright.llm.tasks import rebatch_by_size, add_computed_columns
from foldwright.llm.tree_model import Forest, content_marginals, fit_weights

_TREES_SCHEMA = "parents array<long>, depths array<long>, shares array<double>, features array<string>, labels array<long>"


class ContentModel(NamedTuple):
    """A content classifier. ``weights`` has one row per known feature and a final row of zeros for unknown ones."""

    feature_rows: Mapping[str, int]
    weights: np.ndarray


def fit_content_model(labelled: DataFrame, max_pages: int = 1_500) -> ContentModel:
    """Train on at most ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash.

    A block that matches a line of ``main_text`` is labelled as content, along with all its ancestors.
    Rows with a null are skipped. A model trained on no pages extracts nothing.
    """
    pages = (
        labelled.select("html", "main_text")
        .dropna()
        .orderBy(xxhash64("html", "main_text"))
        .limit(max_pages)
    )
    trees = pages.mapInArrow(_build_labelled_trees, _TREES_SCHEMA).toArrow()
    parents, depths, text_ratios, labels = (
        Ragged.of_lists(trees[name].combine_chunks())
        for name in ("parents", "depths", "shares", "labels")
    )
    features = trees["features"].combine_chunks().flatten().dictionary_encode()
    forest = _build_forest(
        parents, depths.values, text_ratios.values, features.indices.to_numpy()
    )
    weights = fit_weights(forest, labels.values, len(features.dictionary) + 1)
    return ContentModel(
        {name: row for row, name in enumerate(features.dictionary.to_pylist())}, weights
    )


def extract_main_text(
    pages: DataFrame, model: ContentModel, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column of the blocks with content probability above 0.5, one per line in page order.

    Character references are decoded and whitespace within each block is collapsed to single spaces.
    ``<br>`` ends a block. Null, empty and textless pages produce an empty string; malformed or truncated
    markup is parsed on a best-effort basis. Pages are processed independently, with no shuffle, so duplicates
    get identical text. An existing ``text`` column is overwritten. Empty input produces empty output.
    """

    def extract(htmls: pa.Array) -> list:
        trees = [parse_page(html) for html in htmls.to_pylist()]
        parents, depths, text_ratios, features = (
            list(chain.from_iterable(part)) for part in zip(*map(_columns, trees))
        )
        offsets = lengths_to_offsets(list(map(len, trees)))
        feature_idx = np.array([model.feature_rows.get(name, -1) for name in features])
        forest = _build_forest(
            Ragged(np.array(parents), offsets),
            np.array(depths),
            np.array(text_ratios),
            feature_idx,
        )
        is_content = Ragged(content_marginals(forest, model.weights) > 0.5, offsets)
        texts = (
            "\n".join(n.text for n, keep in zip(*page) if keep and n.text)
            for page in zip(trees, is_content.rows())
        )
        return [pa.array(texts, pa.string())]

    return add_computed_columns(pages, html_column, extract, "text string")


def _columns(nodes: list[Node]) -> tuple[list[int], list[int], list[float], list[str]]:
    text_ratios = [len(node.text) / max(1, nodes[0].chars) for node in nodes]
    features = list(chain.from_iterable(extract_node_features(nodes)))
    return (
        [node.parent for node in nodes],
        [node.depth for node in nodes],
        text_ratios,
        features,
    )


def _build_forest(
    parents: Ragged, depths: np.ndarray, text_ratios: np.ndarray, features: np.ndarray
) -> Forest:
    global_parent_idx = np.where(
        parents.values < 0, -1, parents.values + parents.offsets[parents.owners()]
    )
    return Forest(
        global_parent_idx, depths, text_ratios, features.reshape(-1, FEATURES_PER_NODE)
    )


def _build_labelled_trees(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def build_tree(html: str, main_text: str) -> tuple:
        nodes = parse_page(html)
        lines = {" ".join(line.split()) for line in main_text.split("\n")} - {""}
        labels = [int(node.text in lines) for node in nodes]
        for i in range(len(nodes) - 1, 0, -1):
            labels[nodes[i].parent] |= labels[i]
        return *_columns(nodes), labels

    for batch in rebatch_by_size(batches):
        trees = map(
            build_tree, batch["html"].to_pylist(), batch["main_text"].to_pylist()
        )
        yield pa.record_batch(
            list(map(list, zip(*trees))),
            ["parents", "depths", "shares", "features", "labels"],
        )

"""Bucket documents by their rarest shingles, to separate texts that only share a template.

This is prefix filtering (Xiao, Wang, Lin and Yu, 2008). Under a global shingle ordering, the first shingle
that two similar documents share must appear early in both, since the rest of their overlap follows it.
Ordering by ascending frequency puts template shingles last, so they produce no buckets.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    col,
    collect_list,
    count,
    sort_array,
    struct,
    when,
    xxhash64,
)

from foldwright.llm.hot_keys import join_salted
from foldwright.llm.tables import Store
from foldwright.llm.tasks import rebatch_by_size
from foldwright.llm.words import build_shingle_sets


def assign_rare_shingle_buckets(
    texts: DataFrame, shingle_words: int, threshold_pct: int, store: Store
) -> DataFrame:
    """Return ``node, bucket`` assignments. Requires unique ``node`` values and non-null ``node`` and ``text``.

    Any two nodes with a Jaccard similarity of at least ``threshold_pct`` percent share a bucket. Shingles
    that group the same nodes are deduplicated into one bucket, and nodes with no candidate match are omitted.
    """

    def can_meet_threshold(other_size: Column) -> Column:
        return (100 + threshold_pct) * col("rest") >= threshold_pct * (
            col("size") + other_size
        )

    prefixes = store(
        _find_shared_shingles(texts, shingle_words, store).where(
            f"100 * rest >= {threshold_pct} * size"
        )
    )
    # The smaller document in a pair needs at least as much overlap as it would with a document of equal size.
    shingle_stats = prefixes.groupBy("shingle").agg(
        count("*").alias("members"),
        F.min(when(can_meet_threshold(col("size")), col("size"))).alias("smallest"),
        bit_xor(xxhash64("node")).alias("bucket"),
    )
    candidates = join_salted(
        prefixes,
        shingle_stats.where("members > 1 AND smallest IS NOT NULL"),
        ["shingle"],
        "node",
    )
    return (
        candidates.where(can_meet_threshold(col("smallest")))
        .select("node", "bucket")
        .distinct()
    )


def _find_shared_shingles(
    texts: DataFrame, shingle_words: int, store: Store
) -> DataFrame:
    """Return each node's shingles that also occur in another node.

    ``rest`` counts the current shingle and those after it in the node, ordered by ascending frequency.
    """
    explode_fn = partial(_explode_shingles, shingle_words)
    shingles = store(
        texts.select("node", "text").mapInArrow(
            explode_fn, "node long, size long, shingle long"
        )
    )
    counts = shingles.groupBy("shingle").count().where("count > 1")
    by_node = join_salted(shingles, counts, ["shingle"], "node").groupBy("node", "size")
    ordered = by_node.agg(
        sort_array(collect_list(struct("count", "shingle")), asc=False).alias("shared")
    )
    ranked = ordered.selectExpr(
        "node", "size", "posexplode(shared.shingle) AS (commoner, shingle)"
    )
    return ranked.selectExpr("node", "size", "shingle", "commoner + 1L AS rest")


def _explode_shingles(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_size(batches):
        sets = build_shingle_sets(batch["text"], shingle_words)
        row_ids = sets.owners()
        yield pa.record_batch(
            {
                "node": batch["node"].take(row_ids),
                "size": sets.lengths[row_ids],
                "shingle": sets.values.view(np.int64),
            }
        )

"""Near-duplicate document detection by Jaccard similarity of word shingles.

Documents with identical shingle sets are deduplicated into one node. Nodes whose HyperMinHash sketches
match in a band share an LSH bucket. Buckets are processed in tiles of bounded size: one pass filters a
tile's pairs using only sketches, and a second verifies the candidates on full texts and emits a spanning forest.

A bucket too large for one tile is first split into independent tiles, which connects a group of
near-duplicates in linear time. Outliers (members outside the bucket's largest component) are then compared
with all other members in additional tiles, so splitting loses no edges. If there are many outliers, as with
texts that share a template, members are first rebucketed by their rarest shingles, which is also lossless.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    first,
    lit,
    max_by,
    monotonically_increasing_id,
    row_number,
    sequence,
)

from foldwright.hashing import mix
from foldwright.llm.arrays import (
    Ragged,
    binary_to_matrix,
    isin_sorted,
    matrix_to_binary,
    portions,
    concat_ranges,
    run_offsets,
)
from foldwright.llm.components import connected_components
from foldwright.llm.hot_keys import join_salted
from foldwright.llm.hyperminhash import (
    BUCKETS,
    REGISTER_BYTES,
    band_hashes,
    band_width,
    densify,
    estimate_jaccard,
    min_plausible_estimate,
    compute_sketches,
)
from foldwright.llm.rare_shingles import assign_rare_shingle_buckets
from foldwright.llm.tables import (
    Store,
    document_id,
    document_key,
    select_keyed_texts,
    scratch_tables,
    unused_column_name,
    join_lookup,
    add_group_aggregates,
)
from foldwright.llm.tasks import map_groups, rebatch_by_size
from foldwright.llm.words import build_shingle_sets
from foldwright.workspace import materialize

_SKETCHES_SCHEMA = "key struct<rank: long, version: long>, size long, digest binary, registers binary, filled binary"
_SHINGLES_PER_SLOT = 4096
_PAIR_BATCH_SIZE = 4096
# A bucket whose outliers fill more cells than this is rebucketed. This affects performance, not results.
_OUTLIER_CELL_THRESHOLD = 4
# Sentinel band for buckets created by rebucketing.
_ANY_BAND = -1


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate detection.

    Documents match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` percent.

    ``tile_places`` bounds a task's memory and never changes the result: each side of a tile has about
    that many slots, and a document uses one slot plus one for every 4,096 shingles.
    """

    shingle_words: int = 5
    percent: int = 80
    tile_places: int = 256

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.tile_places < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                f"Sizes must be positive and the percentage from 1 to 100: {self}"
            )

    @property
    def band_width(self) -> int:
        return band_width(self.percent / 100)


def mark_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the id, ``n_shingles``, ``component_id`` and ``kept`` flag for each input row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Every match
    is verified on full shingle sets; a pair exactly at the threshold is missed about once in 100,000 times.

    Null, empty and blank texts have no shingles and never match. Null ids sort last. Different texts
    with the same id are ordered by hash. Duplicate rows get identical results, and empty input gives
    empty output.
    """
    return _groups(docs, likeness, id_column, text_column).select(
        document_id(col("key")).alias(id_column),
        col("size").alias("n_shingles"),
        document_id(col("first")).alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the rows that ``mark_near_duplicates`` keeps, with all columns. Duplicate rows are returned once."""
    key = document_key(id_column, text_column)
    key_column = unused_column_name(docs)
    duplicate_keys = (
        _groups(docs, likeness, id_column, text_column)
        .where("key != first")
        .select("key")
        .distinct()
    )
    keyed = docs.withColumn(key_column, key)
    temp_column = unused_column_name(keyed)
    deduplicated = keyed.withColumn(
        temp_column,
        row_number().over(Window.partitionBy(key_column).orderBy(key_column)),
    ).where(col(temp_column) == 1)
    marked = join_lookup(
        deduplicated,
        col(key_column),
        duplicate_keys,
        lambda duplicate: {temp_column: duplicate.isNull()},
    )
    return marked.where(col(temp_column)).drop(key_column, temp_column)


def _groups(
    docs: DataFrame, likeness: SimilarityConfig, id_column: str, text_column: str
) -> DataFrame:
    """Return each row's document ``key``, shingle set ``size`` and the key of the ``first`` document in its group."""
    texts = select_keyed_texts(docs, id_column, text_column)
    with scratch_tables(docs.sparkSession) as store:
        sketches = store(
            texts.mapInArrow(partial(_sketch_batches, likeness), _SKETCHES_SCHEMA)
        )
        sketch_aggs = [
            first(name).alias(name) for name in ("size", "registers", "filled")
        ]
        distinct_sets = (
            sketches.where("size > 0")
            .groupBy("digest")
            .agg(F.min("key").alias("key"), *sketch_aggs)
        )
        nodes = store(distinct_sets.withColumn("node", monotonically_increasing_id()))

        with_components = _add_component(
            nodes.select("node", "digest", "key"),
            _find_components(nodes, texts, likeness, store),
        )
        with_first_key = add_group_aggregates(
            with_components, "component", "node", {"first": (F.min, col("key"))}
        )
        groups = join_salted(
            sketches,
            with_first_key.select("digest", "first"),
            ["digest"],
            "key",
            "left",
        )
        return materialize(
            groups.select("key", "size", coalesce("first", "key").alias("first"))
        )


def _find_components(
    nodes: DataFrame, texts: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    banded = _assign_lsh_buckets(nodes, likeness.band_width)
    bucket_sizes = banded.groupBy("bucket").agg(
        count("*").alias("count"), F.sum("places").alias("load")
    )
    buckets = store(
        bucket_sizes.where("count > 1").select(
            "bucket", _cell_count(col("load"), likeness).alias("cells")
        )
    )
    entries = store(join_salted(banded, buckets, ["bucket"], "node"))
    candidate_nodes = nodes.drop("digest").join(entries, "node", "left_semi")
    members = store(
        candidate_nodes.join(texts, "key")
        .hint("rebalance", "node")
        .dropDuplicates(["node"])
    )

    components = connected_components(
        _links(_build_per_cell_tiles(entries), members, likeness)
    )
    if buckets.where("cells > 1").isEmpty():
        return components
    large_bucket_entries = store(_add_component(entries.where("cells > 1"), components))
    tiles = _build_large_bucket_tiles(large_bucket_entries, members, likeness, store)
    return connected_components(components.union(_links(tiles, members, likeness)))


def _add_component(rows: DataFrame, components: DataFrame) -> DataFrame:
    return rows.join(components, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _assign_lsh_buckets(nodes: DataFrame, width: int) -> DataFrame:
    band_bytes = width * REGISTER_BYTES
    bands = nodes.withColumn(
        "band", explode(sequence(lit(0), lit(BUCKETS // width - 1)))
    )
    bucket_sql = f"xxhash64(band, substring(registers, band * {band_bytes} + 1, {band_bytes})) AS bucket"
    return bands.selectExpr(
        "node", "band", bucket_sql, f"1 + size DIV {_SHINGLES_PER_SLOT} AS places"
    )


def _cell_count(n_slots: Column, likeness: SimilarityConfig) -> Column:
    return ceil(n_slots / likeness.tile_places)


def _build_per_cell_tiles(entries: DataFrame) -> DataFrame:
    """Build one tile per bucket cell. Rows in a tile are compared unless they share a side or a component."""
    tile_sql = "xxhash64(bucket, pmod(xxhash64(bucket, node), cells)) AS tile"
    return entries.selectExpr(
        tile_sql, "band", "node", "node AS side", "node AS component"
    )


def _build_large_bucket_tiles(
    entries: DataFrame, members: DataFrame, likeness: SimilarityConfig, store: Store
) -> DataFrame:
    """Build the remaining tiles for large buckets, rebucketing those with many outliers if that is cheaper."""
    layouts = _compute_bucket_layouts(entries, likeness)
    has_many_outliers = col("stray_cells") > _OUTLIER_CELL_THRESHOLD
    if current_cost := _work(layouts.where(has_many_outliers)):
        to_rebucket = join_salted(
            entries,
            layouts.where(has_many_outliers).select("bucket"),
            ["bucket"],
            "node",
            "left_semi",
        )
        nodes = store(to_rebucket.select("node", "places", "component").distinct())
        texts = members.join(nodes, "node", "left_semi")
        buckets = assign_rare_shingle_buckets(
            texts, likeness.shingle_words, likeness.percent, store
        )
        rebucketed = store(
            buckets.join(nodes, "node").withColumn("band", lit(_ANY_BAND))
        )
        if (
            _work(new_layouts := _compute_bucket_layouts(rebucketed, likeness))
            < current_cost
        ):
            return _build_outlier_tiles(
                entries, layouts.where(~has_many_outliers)
            ).union(_build_outlier_tiles(rebucketed, new_layouts))
    return _build_outlier_tiles(entries, layouts)


def _compute_bucket_layouts(
    entries: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the ``largest`` component, main and outlier cell counts and total tile slots per bucket with outliers."""
    component_sizes = entries.groupBy("bucket", "component").agg(
        F.sum("places").alias("load")
    )
    main_slots = F.max("load")
    outlier_slots = F.sum("load") - F.max("load")
    layouts = component_sizes.groupBy("bucket").agg(
        max_by("component", "load").alias("largest"),
        _cell_count(main_slots, likeness).alias("main_cells"),
        _cell_count(outlier_slots, likeness).alias("stray_cells"),
        (
            F.sum("load") * _cell_count(outlier_slots, likeness)
            + outlier_slots * _cell_count(main_slots, likeness)
        ).alias("work"),
    )
    return materialize(layouts.where("stray_cells > 0"))


def _work(layouts: DataFrame) -> float:
    return layouts.agg(F.sum(col("work").cast("double"))).first()[0] or 0.0


def _build_outlier_tiles(entries: DataFrame, layouts: DataFrame) -> DataFrame:
    """Build tiles that compare members outside a bucket's largest component with all members of the bucket."""
    cell_pairs = join_salted(entries, layouts, ["bucket"], "node").selectExpr(
        "*",
        "IF(component = largest, stray_cells + pmod(xxhash64(node), main_cells), pmod(xxhash64(node), stray_cells))"
        " AS cell",
        "explode(sequence(0, stray_cells + IF(component = largest, 0, main_cells) - 1)) AS opposite",
    )
    tile_sql = (
        "xxhash64(bucket, least(cell, opposite), greatest(cell, opposite)) AS tile"
    )
    return cell_pairs.selectExpr(
        tile_sql, "band", "node", "IF(cell = opposite, node, cell) AS side", "component"
    )


def _links(
    tiles: DataFrame, members: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    with_sketches = tiles.join(
        members.select("node", "size", "registers", "filled"), "node"
    )
    schema = "tile long, node long, component long, place int, partners array<int>"
    candidates = map_groups(
        with_sketches, "tile", "side", partial(_filter_candidates, likeness), schema
    )
    with_texts = candidates.join(members.select("node", "text"), "node")
    return map_groups(
        with_texts,
        "tile",
        "place",
        partial(_verify_candidates, likeness),
        "node long, other long",
    )


def _sketch_batches(
    likeness: SimilarityConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for rows in rebatch_by_size(batches):
        shingle_sets = build_shingle_sets(rows["text"], likeness.shingle_words)
        registers = compute_sketches(shingle_sets)
        digests = np.column_stack(
            [
                shingle_sets.sums(),
                Ragged(mix(shingle_sets.values), shingle_sets.offsets).sums(),
            ]
        )
        yield pa.record_batch(
            {
                "key": rows["key"],
                "size": shingle_sets.lengths,
                "digest": matrix_to_binary(digests),
                "registers": matrix_to_binary(densify(registers)),
                "filled": matrix_to_binary(np.packbits(registers != 0, axis=1)),
            }
        )


def _filter_candidates(
    likeness: SimilarityConfig, rows: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in candidate pairs, each with the in-tile positions of the later rows it is paired with."""
    left, right = map(
        np.concatenate, zip(*_find_candidate_pairs(likeness, rows, tiles))
    )
    paired_indices = np.union1d(left, right)
    tile_starts = np.repeat(np.searchsorted(paired_indices, tiles[:-1]), np.diff(tiles))
    positions = (
        np.searchsorted(paired_indices, np.arange(len(rows))) - tile_starts
    ).astype(np.int32)
    partners = Ragged(
        positions[right], np.append(np.searchsorted(left, paired_indices), len(left))
    )
    candidates = rows.select(["tile", "node", "component"]).take(paired_indices)
    yield candidates.append_column(
        "place", pa.array(positions[paired_indices])
    ).append_column("partners", partners.to_lists())


def _find_candidate_pairs(
    likeness: SimilarityConfig, rows: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield pairs that pass the size and sketch filters, only in their first shared band unless rebucketed."""
    sizes, components, band_ids = (
        rows[name].to_numpy() for name in ("size", "component", "band")
    )
    dense_registers = binary_to_matrix(rows["registers"], "<u2")
    registers = dense_registers * np.unpackbits(
        binary_to_matrix(rows["filled"], np.uint8), axis=1
    )
    bands = band_hashes(dense_registers, likeness.band_width)
    side_offsets = run_offsets(rows["tile"].to_numpy(), rows["side"].to_numpy())
    side_ends = np.repeat(side_offsets[1:], np.diff(side_offsets))
    pair_counts = np.repeat(tiles[1:], np.diff(tiles)) - side_ends

    for start, end in portions(pair_counts, _PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(start, end), pair_counts[start:end])
        right = concat_ranges(side_ends[start:end], pair_counts[start:end])
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        is_eligible = (components[left] != components[right]) & (
            100 * min_sizes >= likeness.percent * max_sizes
        )
        left = left[is_eligible]
        right = right[is_eligible]
        band_matches = bands[left] == bands[right]
        passes_band_filter = np.where(
            band_ids[left] == _ANY_BAND,
            band_matches.any(axis=1),
            band_matches.argmax(axis=1) == band_ids[left],
        )
        left = left[passes_band_filter]
        right = right[passes_band_filter]
        estimates = estimate_jaccard(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        is_candidate = estimates >= min_plausible_estimate(likeness.percent / 100)
        yield left[is_candidate], right[is_candidate]


def _verify_candidates(
    likeness: SimilarityConfig, rows: pa.RecordBatch, tiles: np.ndarray
) -> Iterator[pa.RecordBatch]:
    """Yield edges verified on full shingle sets, skipping pairs already connected within the tile."""
    shingle_sets = build_shingle_sets(rows["text"], likeness.shingle_words)
    partners = Ragged.of_lists(rows["partners"])
    components = rows["component"].to_numpy().copy()
    sources, targets = [], []
    for start, end in pairwise(tiles.tolist()):
        tile_components = components[start:end]
        for row in range(start, end - 1):
            candidates = start + partners.row(row)
            candidates = candidates[components[candidates] != components[row]]
            if not len(candidates):
                continue
            matches = candidates[
                _meets_jaccard_threshold(
                    shingle_sets.row(row),
                    shingle_sets.take(candidates),
                    likeness.percent,
                )
            ]
            for other in matches.tolist():
                if components[other] != components[row]:
                    tile_components[tile_components == components[other]] = components[
                        row
                    ]
                    sources.append(row)
                    targets.append(other)
    nodes = rows["node"].to_numpy()
    yield pa.record_batch({"node": nodes[sources], "other": nodes[targets]})


def _meets_jaccard_threshold(
    own: np.ndarray, others: Ragged, percent: int
) -> np.ndarray:
    intersection_sizes = np.add.reduceat(
        isin_sorted(others.values, own), others.offsets[:-1], dtype=np.int64
    )
    return 100 * intersection_sizes >= percent * (
        len(own) + others.lengths - intersection_sizes
    )

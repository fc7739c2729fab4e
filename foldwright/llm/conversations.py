"""Repair conversations so that an optional system turn is followed by complete user/assistant exchanges.

Keeping a turn is free, reassigning its role or inserting an empty turn costs 2, and deleting
costs 3. Blank and duplicate turns must be deleted, and retaining a truncated turn costs 1 more. The
minimum-cost repair is chosen, with ties broken by the sort order of the audit string (the edits' initials).

A conversation of ordinary length is shuffled once and repaired as a single segment. A longer one is
range-partitioned, sorted and split into segments (the ``stretch`` column). Each segment's cost is computed
for every pair of entry and exit states, and only these summaries are grouped by conversation. The segments
are then repaired in parallel, with the same result as an unsplit repair.
"""

import hashlib
from collections.abc import Callable, Iterator
from itertools import batched, groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count_if,
    expr,
    lag,
    length,
    lit,
    monotonically_increasing_id,
    regexp_count,
    rpad,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from foldwright.llm.arrays import Ragged, lengths_to_offsets, concat_ranges, run_offsets
from foldwright.llm.edit_graph import (
    DELETE,
    EDITS,
    INSERT,
    KEEP,
    OPEN_END,
    ROLES,
    STATES,
    EditGraph,
)
from foldwright.llm.hot_keys import join_salted
from foldwright.llm.tables import (
    Store,
    column,
    scratch_tables,
    text_or_empty,
    write_table,
)
from foldwright.llm.tasks import map_groups
from foldwright.workspace import new_checkpoint_path

TURNS_PER_SEGMENT = 4096
FAULTS = BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

_FAULT_PENALTIES = np.array([np.inf, np.inf, 1.0, 0.0])
_WHITE_SPACE = " \t\n\v\f\r"
_SENTENCE_END = r"[.!?]\z"
_VALID_TRANSITION_PATTERN = "s(?=u)|u(?=a)|a(?=u)"
_DIGESTS_PER_BATCH = 4096

# A segment plan holds the segment's entry and exit states, and the number of steps and output turns before it.
_SINGLE_SEGMENT_PLAN = {"entry": OPEN_END, "exit": OPEN_END, "steps": 0, "kept": 0}
_SEGMENT_PLAN_SCHEMA = "stretch long, entry long, exit long, steps long, kept long"
_EDITS_SCHEMA = """step long, edit string, cost long, position long, role string, text string,
            turn long, original_role string, fault string"""


def repair_conversations(
    turns: DataFrame,
    id_column: str = "conv_id",
    turn_column: str = "turn",
    role_column: str = "role",
    text_column: str = "text",
    stretch_turns: int = TURNS_PER_SEGMENT,
    output: str | None = None,
) -> DataFrame:
    """Repair conversations and return one row per edit, written as Parquet to ``output`` or a checkpoint path.

    Columns: ``conv_id``; the edit's zero-based ``step``, one-letter ``edit`` code and ``cost``; the
    repaired turn's ``position`` and ``role``, both null if it is deleted; ``text``; and the input
    row's ``turn``, ``original_role`` and first ``fault``, all null for an insert. A turn is blank
    if it is empty or only ASCII whitespace, a duplicate if an earlier turn has the same role and text,
    and truncated if it lacks sentence-ending punctuation. Roles are identified by their first letter.

    Rows are ordered by turn (nulls first), role and text. Null roles and texts are treated as empty
    strings, and null ids form one conversation. A repeated row counts as a duplicate, text is never
    shortened, other columns are dropped, and empty input produces empty output.
    """
    spark = turns.sparkSession
    turns_df = turns.select(
        struct(column(id_column).alias("conv_id")).alias("conversation"),
        column(turn_column).cast("long").alias("turn"),
        text_or_empty(role_column).alias("role"),
        text_or_empty(text_column).alias("text"),
    )
    with scratch_tables(spark) as store:
        oversized_df = store(
            turns_df.groupBy("conversation").count().where(col("count") > stretch_turns)
        )
        if oversized_df.isEmpty():
            planned_df = _add_single_segment_plan(turns_df)
        else:
            joined_df = join_salted(
                turns_df,
                oversized_df,
                ["conversation"],
                struct("turn", "role", "text"),
                "left",
            )
            segmented_df = _cut(
                store(joined_df.where("count IS NOT NULL").drop("count")),
                stretch_turns,
                store,
            )
            planned_df = _add_single_segment_plan(
                joined_df.where("count IS NULL").drop("count")
            ).unionByName(_add_multi_segment_plan(segmented_df, store))
        return write_table(
            _map_segments(planned_df, _edits, _EDITS_SCHEMA),
            output or new_checkpoint_path(spark, "conversation-edits"),
        )


def get_repaired_turns(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations as ``conv_id, turn, role, text``, with turns renumbered from 0."""
    return edits.where("position IS NOT NULL").select(
        "conv_id", col("position").alias("turn"), "role", "text"
    )


def build_repair_report(edits: DataFrame) -> DataFrame:
    """Return each conversation's fault counts, and the ``cost`` and ``audit`` string of its repair.

    ``gaps`` counts the turn numbers missing between its first and last turn. ``illegal`` counts role
    transitions other than system to user, user to assistant, or assistant to user.
    """
    role_initial = coalesce(rpad("original_role", 1, "?"), lit(""))
    partials_df = edits.groupBy(
        "conv_id", expr(f"step DIV {TURNS_PER_SEGMENT}").alias("piece")
    ).agg(
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        F.sum("cost").alias("cost"),
        collect_set("turn").alias("turns"),
        _concat_ordered("step", role_initial).alias("initials"),
        _concat_ordered("step", col("edit")).alias("audit"),
    )
    first_turn = array_min("turns")
    last_turn = array_max("turns")
    overlaps_previous = first_turn == lag(last_turn).over(
        Window.partitionBy("conv_id").orderBy("piece")
    )
    partials_df = partials_df.withColumn(
        "new_turns", size("turns") - coalesce(overlaps_previous.cast("int"), lit(0))
    )

    gaps = (
        F.max(last_turn).cast("decimal(20)")
        - F.min(first_turn)
        + 1
        - F.sum("new_turns")
    )
    role_initials = _concat_ordered("piece", col("initials"))
    return partials_df.groupBy("conv_id").agg(
        coalesce(gaps, lit(0)).try_cast("long").alias("gaps"),
        *(F.sum(fault).alias(fault) for fault in FAULTS),
        (
            length(role_initials)
            - 1
            - regexp_count(role_initials, lit(_VALID_TRANSITION_PATTERN))
        )
        .cast("long")
        .alias("illegal"),
        F.sum("cost").alias("cost"),
        _concat_ordered("piece", col("audit")).alias("audit"),
    )


def compute_transcript_digests(turns: DataFrame) -> DataFrame:
    """Return each ``conv_id`` and the ``sha256`` of its ``role:text`` lines, hashed incrementally batch by batch."""

    def iter_digests(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[pa.Scalar, str]]:
        lines = (
            pair
            for batch in batches
            for pair in zip(batch["conv_id"], batch["line"].to_pylist())
        )
        for conv_id, group in groupby(lines, itemgetter(0)):
            digest = hashlib.sha256(next(group)[1])
            for _, line in group:
                digest.update(b"\n" + line)
            yield conv_id, digest.hexdigest()

    def iter_digest_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for digest_batch in batched(iter_digests(batches), _DIGESTS_PER_BATCH):
            ids, hashes = zip(*digest_batch)
            yield pa.record_batch(
                {"conv_id": pa.array(ids, ids[0].type), "sha256": hashes}
            )

    lines_df = turns.select(
        "conv_id", "turn", concat_ws(":", "role", "text").cast("binary").alias("line")
    )
    sorted_df = lines_df.repartition("conv_id").sortWithinPartitions("conv_id", "turn")
    return sorted_df.mapInArrow(
        iter_digest_batches, f"conv_id {dict(turns.dtypes)['conv_id']}, sha256 string"
    )


def _concat_ordered(order_column: str, values: Column) -> Column:
    return array_join(
        sort_array(collect_list(struct(order_column, values.alias("letters"))))[
            "letters"
        ],
        "",
    )


def _add_single_segment_plan(df: DataFrame) -> DataFrame:
    plan_columns = {
        name: lit(value).cast("long")
        for name, value in (_SINGLE_SEGMENT_PLAN | {"stretch": 0}).items()
    }
    return df.withColumns(plan_columns | {"repeats": lit(False)})


def _cut(df: DataFrame, stretch_turns: int, store: Store) -> DataFrame:
    """Assign each row a segment id (``stretch``) and flag duplicates across its whole conversation (``repeats``)."""
    sort_columns = ["conversation", "turn", "role", "text", "place"]
    # A provisional row id lets range partitioning spread even identical rows across tasks.
    partitioned_df = df.withColumn(
        "place", monotonically_increasing_id()
    ).repartitionByRange(*sort_columns)
    indexed_df = store(
        partitioned_df.sortWithinPartitions(*sort_columns).withColumn(
            "place", monotonically_increasing_id()
        )
    )
    first_seen_df = indexed_df.groupBy("conversation", "role", sha2("text", 256)).agg(
        F.min("place").alias("first")
    )
    joined_df = indexed_df.join(
        first_seen_df.select("first"), col("place") == col("first"), "left"
    )
    return store(
        joined_df.selectExpr(
            *df.columns,
            f"place DIV {stretch_turns} AS stretch",
            "first IS NULL AS repeats",
        )
    )


def _add_multi_segment_plan(segmented_df: DataFrame, store: Store) -> DataFrame:
    """Add each segment's plan columns from the optimal repair of its whole conversation."""
    options_df = _map_segments(
        segmented_df,
        _enumerate_segment_options,
        f"{_SEGMENT_PLAN_SCHEMA}, cost long, rank long",
    )
    plans_df = options_df.groupBy("conv_id").applyInArrow(
        _select_min_cost_options, options_df.drop("cost", "rank").schema
    )
    keyed_df = plans_df.withColumn("conversation", struct("conv_id")).drop("conv_id")
    return segmented_df.join(store(keyed_df), ["conversation", "stretch"])


class _Stretches(NamedTuple):
    """A batch of sorted rows with segment offsets, and each row's role and first fault as integer codes."""

    rows: pa.RecordBatch
    offsets: np.ndarray
    roles: np.ndarray
    faults: np.ndarray

    @classmethod
    def of(cls, rows: pa.RecordBatch) -> "_Stretches":
        conv_codes, role_codes, text_codes = (
            pc.dictionary_encode(rows[name], "encode").indices.to_numpy()
            for name in ("conv_id", "role", "text")
        )
        offsets = run_offsets(conv_codes, rows["stretch"].to_numpy())
        dedup_keys = text_codes, role_codes, np.repeat(offsets[:-1], np.diff(offsets))
        sort_order = np.lexsort(dedup_keys)
        first_indices = sort_order[
            run_offsets(*(key[sort_order] for key in dedup_keys))[:-1]
        ]
        is_duplicate = np.ones(len(rows), bool)
        is_duplicate[first_indices] = np.asarray(rows["repeats"])[first_indices]

        trimmed = pc.ascii_rtrim(rows["text"], _WHITE_SPACE)
        has_sentence_end = np.asarray(pc.match_substring_regex(trimmed, _SENTENCE_END))
        faults = np.argmax(
            [
                np.asarray(pc.equal(trimmed, "")),
                is_duplicate,
                ~has_sentence_end,
                has_sentence_end,
            ],
            axis=0,
        )
        role_indices = pc.index_in(
            pc.utf8_slice_codeunits(rows["role"], 0, 1),
            pa.array([role[0] for role in ROLES]),
        )
        return cls(rows, offsets, role_indices.fill_null(-1).to_numpy(), faults)

    def each(self, name: str) -> np.ndarray:
        """Return one value per segment from a column that is constant within each segment."""
        return self.rows[name].to_numpy()[self.offsets[:-1]]

    def graph(self, stretches: np.ndarray, exit_states: np.ndarray) -> EditGraph:
        row_indices, offsets = Ragged(np.arange(len(self.rows)), self.offsets).take(
            stretches
        )
        return EditGraph(
            Ragged(self.roles[row_indices], offsets),
            _FAULT_PENALTIES[self.faults[row_indices]],
            exit_states,
        )


def _map_segments(
    df: DataFrame, func: Callable[[_Stretches], dict], schema: str
) -> DataFrame:
    sort_columns = [
        "conversation.conv_id",
        "stretch",
        "turn",
        "role",
        "text",
        "repeats",
    ]
    plan_columns = [name for name in _SINGLE_SEGMENT_PLAN if name in df.columns]
    keyed_df = df.select(
        xxhash64("conversation", "stretch").alias("key"),
        struct(*sort_columns, *plan_columns).alias("row"),
    )

    def process_batch(batch: pa.RecordBatch, _: np.ndarray) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch(
            func(_Stretches.of(pa.RecordBatch.from_struct_array(batch["row"])))
        )

    id_type = df.schema["conversation"].dataType["conv_id"].dataType.simpleString()
    return map_groups(
        keyed_df, "key", "row", process_batch, f"conv_id {id_type}, {schema}"
    )


def _edits(stretches: _Stretches) -> dict:
    rows = stretches.rows
    segment_indices = np.arange(len(stretches.offsets) - 1)
    graph = stretches.graph(segment_indices, stretches.each("exit"))
    steps = graph.follow(graph.starts(segment_indices, stretches.each("entry")))
    lengths = np.diff(steps.offsets)
    is_deleted = steps.edits == DELETE
    output_offsets = lengths_to_offsets(~is_deleted)
    positions = output_offsets[:-1] + np.repeat(
        stretches.each("kept") - output_offsets[steps.offsets[:-1]], lengths
    )
    source_indices = pa.array(steps.turns, mask=steps.edits == INSERT)
    original_roles = rows["role"].take(source_indices)
    expected_roles = pa.array(ROLES).take(
        pa.array(steps.awaited_roles, mask=is_deleted)
    )
    return {
        "conv_id": rows["conv_id"].take(np.repeat(stretches.offsets[:-1], lengths)),
        "step": concat_ranges(stretches.each("steps"), lengths),
        "edit": pa.array(list(EDITS)).take(steps.edits),
        "cost": steps.costs,
        "position": pa.array(positions, mask=is_deleted),
        "role": pc.if_else(steps.edits == KEEP, original_roles, expected_roles),
        "text": rows["text"].take(source_indices).fill_null(""),
        "turn": rows["turn"].take(source_indices),
        "original_role": original_roles,
        "fault": pa.array([*FAULTS, None]).take(stretches.faults).take(source_indices),
    }


def _enumerate_segment_options(stretches: _Stretches) -> dict:
    """List each segment's feasible entry/exit state pairs. ``rank`` orders the audit strings within a segment."""
    boundary_states = np.array([OPEN_END, *STATES])
    num_segments = len(stretches.offsets) - 1
    segment_indices = np.repeat(np.arange(num_segments), len(boundary_states))
    exit_states = np.tile(boundary_states, num_segments)
    graph = stretches.graph(segment_indices, exit_states)
    variants, entry_states = np.repeat(
        np.arange(len(exit_states)), len(boundary_states)
    ), np.tile(boundary_states, len(exit_states))
    start_nodes = graph.starts(variants, entry_states)
    variants, entry_states, start_nodes = (
        values[np.isfinite(graph.costs[start_nodes])]
        for values in (variants, entry_states, start_nodes)
    )
    steps = graph.follow(start_nodes)
    return {
        "conv_id": stretches.rows["conv_id"].take(
            stretches.offsets[segment_indices[variants]]
        ),
        "stretch": stretches.each("stretch")[segment_indices[variants]],
        "entry": entry_states,
        "exit": exit_states[variants],
        "steps": np.diff(steps.offsets),
        "kept": np.diff(lengths_to_offsets(steps.edits != DELETE)[steps.offsets]),
        "cost": graph.costs[start_nodes].astype(np.int64),
        "rank": graph.ranks[start_nodes],
    }


def _select_min_cost_options(options: pa.Table) -> pa.Table:
    """Select one option per segment to minimize a conversation's total cost, breaking ties by audit string."""
    options = options.sort_by([("stretch", "descending")])
    columns = options.select(["stretch", "entry", "exit", "cost", "rank"]).columns
    segment_ids, entry_states, exit_states, costs, ranks = map(np.asarray, columns)
    next_option = np.empty(len(options), np.int64)
    # Maps a boundary state to the (cost, audit rank, first option) of the best repair of the remaining segments.
    best_suffixes = {OPEN_END: (0, 0, -1)}
    for segment_id, group in groupby(range(len(options)), segment_ids.__getitem__):
        best_by_entry = {}
        for option in group:
            if exit_states[option] in best_suffixes and (
                entry_states[option] == OPEN_END
            ) == (segment_id == segment_ids[-1]):
                suffix_cost, suffix_rank, next_option[option] = best_suffixes[
                    exit_states[option]
                ]
                candidate = (
                    costs[option] + suffix_cost,
                    (ranks[option], suffix_rank),
                    option,
                )
                best_by_entry[entry_states[option]] = min(
                    candidate, best_by_entry.get(entry_states[option], candidate)
                )
        audit_keys = sorted(audit_key for _, audit_key, _ in best_by_entry.values())
        best_suffixes = {
            state: (total, audit_keys.index(audit_key), option)
            for state, (total, audit_key, option) in best_by_entry.items()
        }

    path = [best_suffixes[OPEN_END][2]]
    while next_option[path[-1]] >= 0:
        path.append(next_option[path[-1]])
    selected = options.take(path)
    offsets = {
        name: lengths_to_offsets(selected[name].to_numpy())[:-1]
        for name in ("steps", "kept")
    }
    return pa.table(
        {name: selected[name] for name in ("conv_id", "stretch", "entry", "exit")}
        | offsets
    )

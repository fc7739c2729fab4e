"""Tests for conversation repair. All chat turns are synthetic."""

import hashlib
import heapq
import random
import re
from collections import Counter, defaultdict
from itertools import pairwise

import pytest

from foldwright.llm.conversations import (
    repair_conversations,
    build_repair_report,
    get_repaired_turns,
    compute_transcript_digests,
)
from foldwright.operators.frames import create_local_table
from tests.llm.support import with_clashing_columns

SCHEMA = "conv_id long, turn long, role string, text string"


def min_cost_repair(rows, defects):
    """Find the minimum-cost edit sequence by best-first search, validating each role prefix with a regex."""
    queue, visited = [(0, "", 0, ())], {}
    while True:
        cost, audit, index, turns = heapq.heappop(queue)
        initials = "".join(role[:1] or "?" for role, _ in turns)
        if index == len(rows) and re.fullmatch("(s?(ua)+)?", initials):
            return cost, audit, turns
        if not re.fullmatch("s?(ua)*u?", initials):
            continue
        # An equal-cost path to a visited state can only win the tie-break if the earlier audit is a prefix of its own.
        first_visit = visited.setdefault((index, initials[-1:]), (cost, audit))
        if first_visit[0] < cost or not audit.startswith(first_visit[1]):
            continue
        edits = [(2, "I", 0, [(role, "")]) for role in ("user", "assistant")]
        if index < len(rows):
            (_, original_role, text), penalty = (
                rows[index],
                defects[index] == "truncated",
            )
            edits.append((3, "D", 1, []))
            if defects[index] not in ("blank", "duplicate"):
                edits.append((penalty, "K", 1, [(original_role, text)]))
                edits += [
                    (2 + penalty, "R", 1, [(role, text)])
                    for role in ("user", "assistant")
                ]
        for edit_cost, op_code, step, new_turns in edits:
            heapq.heappush(
                queue,
                (cost + edit_cost, audit + op_code, index + step, (*turns, *new_turns)),
            )


def brute_force(rows):
    """Return the expected report row (with digest) and repaired turns for a conversation's (turn, role, text) rows."""
    rows = [(turn, role or "", text or "") for turn, role, text in rows]
    rows.sort(key=lambda row: (row[0] is not None, row[0] or 0, *row[1:]))
    defects, seen = [], set()
    for _, role, text in rows:
        last_char = text.strip(" \t\n\v\f\r")[-1:]
        checks = {
            "blank": not last_char,
            "duplicate": (role, text) in seen,
            "truncated": last_char not in ".!?",
        }
        defects.append(next((name for name, failed in checks.items() if failed), None))
        seen.add((role, text))
    turn_numbers = {turn for turn, _, _ in rows if turn is not None}
    gaps = (
        max(turn_numbers) - min(turn_numbers) + 1 - len(turn_numbers)
        if turn_numbers
        else 0
    )
    invalid_transitions = sum(
        a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairwise(rows)
    )
    cost, audit, turns = min_cost_repair(rows, defects)
    digest = hashlib.sha256("\n".join(map(":".join, turns)).encode()).hexdigest()
    defect_counts = map(
        Counter(defects).__getitem__, ("blank", "duplicate", "truncated")
    )
    return (gaps, *defect_counts, invalid_transitions, cost, audit, digest), list(turns)


def by_conversation(rows):
    grouped = defaultdict(list)
    for conv_id, *row in rows:
        grouped[conv_id].append(tuple(row))
    return grouped


def generate_turns(conv_id, num_turns):
    rng = random.Random(conv_id)
    roles = ["user", "assistant"] * 4 + ["system", "system", "tool", "agent", "", None]
    texts = ["Hello.", " \t\n", None, "", "Why?\r\n", "cut", "é ", "done. "]
    for index in range(num_turns):
        text = (
            rng.choice(texts)
            if rng.random() < 0.4
            else f"Line {index}{rng.choice('..!?,')}"
        )
        yield conv_id, rng.choice(
            [None, index // 2, *[index] * 6, 2 * index]
        ), rng.choice(roles), text


def assert_repaired_like_brute_force(edits_df, rows):
    expected = {
        conv_id: brute_force(conv_rows)
        for conv_id, conv_rows in by_conversation(rows).items()
    }
    digests = dict(compute_transcript_digests(get_repaired_turns(edits_df)).collect())
    empty_digest = hashlib.sha256().hexdigest()
    report = {
        row[0]: (*row[1:], digests.get(row[0], empty_digest))
        for row in build_repair_report(edits_df).collect()
    }
    assert report == {
        conv_id: report_row for conv_id, (report_row, _) in expected.items()
    }
    turns = by_conversation(get_repaired_turns(edits_df).collect())
    for conv_id, (_, expected_turns) in expected.items():
        assert sorted(turns[conv_id]) == [
            (index, *turn) for index, turn in enumerate(expected_turns)
        ]


@pytest.mark.parametrize("stretch_turns", [4096, 3, 1])
def test_repairs_match_brute_force_for_any_chunk_size(spark, stretch_turns):
    rows = [
        row
        for conv_id in range(400)
        for row in generate_turns(conv_id, 1 + conv_id % 11)
    ]
    rows += [*generate_turns(-1, 300), *rows[:40], *[(500, 7, "user", "Again.")] * 50]
    rows += [
        (None, None, None, None),
        (None, 1, "user", "word " * 100_000),
        (501, 2**62, "system", "Be brief."),
    ]
    rows += [(502, turn, "user", "") for turn in range(9)] + [
        (502, 9, "system", "Late."),
        (502, 10, "user", "Hi."),
    ]
    df = with_clashing_columns(
        create_local_table(spark, rows, SCHEMA).selectExpr(
            "*", "1 AS count", "2 AS stretch"
        )
    )
    assert_repaired_like_brute_force(
        repair_conversations(df.repartition(3), stretch_turns=stretch_turns), rows
    )


def test_multi_chunk_report_matches_single_chunk_report(spark):
    turns_df = spark.range(10_000).selectExpr(
        "'chat' AS conv_id",
        "id DIV 3 * 2 AS turn",
        "if(id % 2 = 0, 'user', 'assistant') AS role",
        "id || '.' AS text",
    )
    single_chunk_report = build_repair_report(
        repair_conversations(turns_df, stretch_turns=10_000)
    ).collect()
    assert (
        build_repair_report(repair_conversations(turns_df, stretch_turns=500)).collect()
        == single_chunk_report
    )
    (report_row,) = single_chunk_report
    assert (report_row.gaps, len(report_row.audit.replace("I", ""))) == (3333, 10_000)


def test_returns_expected_edits_for_small_conversation(spark):
    texts = {0: "Hi.", 1: "Hi.", 3: "Hello!", 4: "Are you"}
    df = create_local_table(
        spark,
        [(1, n, "user", text) for n, text in texts.items()],
        "id int, n int, by string, x string",
    )
    assert sorted(repair_conversations(df.where("n < 4"), *df.columns).collect()) == [
        (1, 0, "K", 0, 0, "user", "Hi.", 0, "user", None),
        (1, 1, "D", 3, None, None, "Hi.", 1, "user", "duplicate"),
        (1, 2, "R", 2, 1, "assistant", "Hello!", 3, "user", None),
    ]
    assert sorted(repair_conversations(df.where("n IN (0, 4)"), *df.columns).collect())[
        1:
    ] == [(1, 1, "R", 3, 1, "assistant", "Are you", 4, "user", "truncated")]
    assert sorted(repair_conversations(df.where("n = 0"), *df.columns).collect())[
        1:
    ] == [(1, 1, "I", 2, 1, "assistant", "", None, None, None)]


def test_empty_input_produces_no_edits(spark):
    edits_df = repair_conversations(create_local_table(spark, [], SCHEMA))
    assert (
        build_repair_report(edits_df).collect()
        == compute_transcript_digests(get_repaired_turns(edits_df)).collect()
        == []
    )

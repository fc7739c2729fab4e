import random

import pytest
from hypothesis import given
from hypothesis import strategies as st

from foldwright.llm import jobs
from foldwright.llm.line_duplicates import drop_duplicate_lines, is_within_edit_distance
from tests.llm.support import make_documents, random_text
from tests.support import assert_same_rows

RESULT_COLUMNS = ["doc_id", "text", "n_exact_lines", "n_near_lines"]


def levenshtein(first: str, second: str) -> int:
    row = list(range(len(second) + 1))
    for i, a in enumerate(first, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(second):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def brute_force_deduplicate(
    rows: list[tuple], max_edits: int, length_threshold: int = 0
) -> list[tuple]:
    seen_lines, result = set(), []
    for doc_id, text in sorted(rows):
        retained_lines, n_exact, n_near = [], 0, 0
        for raw_line in text.split("\n"):
            line = raw_line.strip()
            candidates = [
                other
                for other in seen_lines
                if line and other and max(len(line), len(other)) > length_threshold
            ]
            if line and line in seen_lines:
                n_exact += 1
            elif any(levenshtein(line, other) <= max_edits for other in candidates):
                n_near += 1
            else:
                retained_lines.append(raw_line)
            seen_lines.add(line)
        result.append((doc_id, "\n".join(retained_lines), n_exact, n_near))
    return result


@given(st.text("abé", max_size=7), st.text("abé", max_size=7), st.integers(0, 3))
def test_bounded_edit_distance_matches_levenshtein(first, second, max_edits):
    assert is_within_edit_distance(first, second, max_edits) == (
        levenshtein(first, second) <= max_edits
    )


@pytest.mark.parametrize(("max_edits", "untouched"), [(0, 0), (1, 0), (1, 3), (2, 0)])
def test_line_deduplication_matches_brute_force(spark, max_edits, untouched):
    rng = random.Random(max_edits)
    lines = [
        "".join(rng.choices("ab🙂 ", [4, 4, 3, 1], k=rng.randint(0, 6 + 2 * max_edits)))
        for _ in range(500)
    ]
    rows = [
        (doc_id, "\n".join(lines[i::50]))
        for i, doc_id in enumerate(rng.sample(range(-20, 500), 50))
    ]
    expected = brute_force_deduplicate(rows, max_edits, untouched)
    assert sum(row[3] for row in expected) >= 50 * min(max_edits, 1)
    deduplicated_df = drop_duplicate_lines(
        make_documents(spark, rows), max_edits, untouched
    )
    assert_same_rows(deduplicated_df.select(RESULT_COLUMNS).collect(), expected)


def test_handles_edge_case_rows_long_lines_and_shared_footer(spark):
    long_line = random_text(1, 20_000)
    footer = "Served by node number {} of the farm"
    rows = [
        (1, None),
        (2, ""),
        (3, " \n\n"),
        (4, "twice\nown"),
        (4, "twice\nown"),
        (None, "twice\r\nlast"),
    ]
    rows += [(5, long_line), (6, f"{long_line[:70_000]}!{long_line[70_000:]}\n\nend")]
    rows += [(10 + n, f"story {n}\n{footer.format(n % 10)}") for n in range(300)]
    expected = [(*row, 0, 0) for row in [*rows[:5], rows[6], rows[8]]] + [
        (None, "last", 1, 0),
        (6, "\nend", 0, 1),
    ]
    expected += [(10 + n, f"story {n}", int(n > 9), int(n <= 9)) for n in range(1, 300)]
    docs = make_documents(spark, rows)
    deduplicated_df = drop_duplicate_lines(docs, min_untouched=9)
    assert deduplicated_df.columns == docs.columns + RESULT_COLUMNS[2:]
    assert_same_rows(deduplicated_df.select(RESULT_COLUMNS).collect(), expected)


def test_empty_input_returns_no_rows(spark):
    assert drop_duplicate_lines(make_documents(spark, [])).collect() == []


def test_removes_short_near_duplicates_unless_exempted_by_length(spark, tmp_path):
    # Synthetic data: each line of the second document is at edit distance 1 from a line of the first.
    rows = [
        (1, "Yes, we ship abroad.\nRead more!\nThank you\nSubscribe!\nChapter 1"),
        (2, "Yes we ship abroad.\nRead more.\nThank you!\nSubscribe\nChapter 2"),
    ]
    deduplicated_df = drop_duplicate_lines(
        make_documents(spark, rows), min_untouched=9
    ).select(RESULT_COLUMNS)
    assert_same_rows(
        deduplicated_df.collect(), [(*rows[0], 0, 0), (2, "Chapter 2", 0, 4)]
    )
    make_documents(spark, rows).write.parquet(f"{tmp_path}/documents.parquet")
    assert max(jobs.deduplicate_document_lines(spark, str(tmp_path)).collect()) == (
        2,
        "",
        0,
        5,
        0,
    )

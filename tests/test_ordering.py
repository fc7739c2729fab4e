from collections import Counter
from itertools import accumulate, pairwise

import pytest

from foldwright.jobs import cleaning
from foldwright.operators.folds import assign_folds
from foldwright.operators.ordering import with_position, with_running_sums
from foldwright.schema import FOLD, LABEL, POSITION, ROW
from tests import brute_force
from tests.support import (
    NO_BROADCAST,
    column,
    collect_ordered,
    read_rows,
    settings,
    table,
)


def test_positions_follow_row_order_across_partitions(spark):
    df = (
        spark.range(5000).selectExpr(f"(id - 100) * 5000000000 AS {ROW}").repartition(5)
    )
    with settings(spark, NO_BROADCAST):
        assert collect_ordered(with_position(df), POSITION) == list(range(1, 5001))
    assert with_position(df.limit(0)).count() == 0


def test_running_sums_restart_in_each_group(spark):
    rows = [(int(i > 900), i % 4) for i in range(1000)]
    with settings(spark, NO_BROADCAST):
        sums_df = with_running_sums(
            table(spark, "kind int, weight int", rows),
            "kind",
            [ROW],
            {"so_far": "weight"},
        )
        running_sums = collect_ordered(sums_df, "so_far")
    weights = [weight for _, weight in rows]
    assert running_sums == [*accumulate(weights[:901]), *accumulate(weights[901:])]


def test_folds_depend_on_seed_but_not_on_partitioning(spark):
    df = table(spark, f"{LABEL} int", [(int(i % 10 == 0),) for i in range(700)])
    folds = collect_ordered(assign_folds(df, stratified=True)[0], FOLD)
    with settings(spark, {"spark.sql.shuffle.partitions": "37"}):
        assert (
            collect_ordered(assign_folds(df.repartition(3), stratified=True)[0], FOLD)
            == folds
        )
    assert collect_ordered(assign_folds(df, seed=43, stratified=True)[0], FOLD) != folds


@pytest.mark.parametrize(("row_count", "fold_count"), [(0, 4), (499, 4), (500, 5)])
def test_default_fold_count_depends_on_row_count(spark, row_count, fold_count):
    assert assign_folds(column(spark, "int", range(row_count)))[1] == fold_count


def assert_even_and_shuffled(folds):
    fold_sizes = Counter(folds)
    assert sorted(fold_sizes) == [0, 1, 2, 3, 4]
    assert max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
    assert (
        0.1
        < sum(first == second for first, second in pairwise(folds)) / len(folds)
        < 0.3
    )


def test_listing_folds_are_balanced_and_shuffled(spark, data_dir):
    rows = sorted(cleaning.kfold_assign(spark, data_dir).collect())
    assert [row.row_no for row in rows] == [
        row["row_no"] for row in read_rows(data_dir, "listing_train")
    ]
    assert_even_and_shuffled([row.fold for row in rows])


def test_booking_folds_are_stratified_by_label(spark, data_dir):
    rows = sorted(cleaning.stratified_kfold_assign(spark, data_dir).collect())
    labelled = brute_force.labelled_bookings(read_rows(data_dir, "booking_train"))
    assert [row[:3] for row in rows] == [
        (row["row_no"], row["label"], 5) for row in labelled
    ]
    for label in (0, 1):
        assert_even_and_shuffled([row.fold for row in rows if row.label == label])

import random

import numpy as np
import pytest

from foldwright.models import vectors
from foldwright.models.preprocessing import Inputs, Preprocessor
from foldwright.schema import FOLD, ROW
from tests.brute_force import one_hot_design
from tests.support import column, table


def collect_feature_matrix(preprocessor, df, layout, subset=0):
    encoded_df = preprocessor.encode(
        preprocessor.look_up(preprocessor.inputs.gather(df)), subset
    )
    rows = encoded_df.select(ROW, preprocessor.packer(subset).vectors(layout)).collect()
    return np.array([vector.toArray() for _, vector in sorted(rows)])


def test_multi_fold_fit_matches_fitting_each_fold_separately(spark):
    rng = random.Random(3)
    inputs = Inputs(
        ["amount", "only_in_fold_0", "constant"],
        ["tail", "rare_mode", "word_in_fold_1"],
    )
    records = [
        {
            "amount": rng.choice(
                [None, float("inf"), rng.gauss(1e9, 1), rng.gauss(1e9, 1)]
            ),
            "only_in_fold_0": rng.random() if n % 3 == 0 else None,
            "constant": 0.1,
            "tail": rng.choice(
                [
                    None,
                    f"v{int(rng.expovariate(0.08))}",
                    f"v{int(rng.expovariate(0.08))}",
                ]
            ),
            "rare_mode": None if n % 4 == 0 else f"u{n // 2}",
            "word_in_fold_1": rng.choice("ab") if n % 3 == 1 else None,
            FOLD: n % 3,
        }
        for n in range(90)
    ]
    schema = ", ".join(
        [
            *(f"{n} double" for n in inputs.numbers),
            *(f"{n} string" for n in inputs.categories),
            f"{FOLD} int",
        ]
    )
    df = table(spark, schema, (record.values() for record in records))
    preprocessor = Preprocessor.fit(
        inputs.gather(df), [f"{FOLD} != {fold}" for fold in (-1, 0, 1, 2)]
    )

    for subset, fold in enumerate((-1, 0, 1, 2)):
        actual = collect_feature_matrix(preprocessor, df, vectors.ONE_HOT, subset)
        expected = one_hot_design(
            [record for record in records if record[FOLD] != fold], records, inputs
        )[:, 1:]
        # Compare Gram matrices so that slot order and unused slots do not affect the result.
        assert actual @ actual.T == pytest.approx(expected @ expected.T, abs=1e-5)


def test_frequent_categories_get_unique_slots_at_high_cardinality(spark):
    cardinality = 2**18 + 1000
    df = spark.range(3 * cardinality).selectExpr(
        f"id AS {ROW}", f"lpad(string(id % {cardinality}), 6, '0') AS x"
    )
    preprocessor = Preprocessor.fit(Inputs([], ["x"]).gather(df))
    test_df = column(spark, "string", ["000005", str(2**18 + 5), str(cardinality - 1)])
    actual = (
        preprocessor.transform(test_df)
        .select(ROW, preprocessor.packer().vectors(vectors.ONE_HOT))
        .collect()
    )
    assert [(v.size, *v.indices) for _, v in sorted(actual)] == [
        (cardinality, 5),
        (cardinality, 2**18 + 5),
        (cardinality, cardinality - 1),
    ]


def test_preprocesses_numeric_only_table(spark):
    df = column(spark, "double", [1.0, None, 4.0])
    assert collect_feature_matrix(
        Preprocessor.fit(Inputs(["x"], []).gather(df)), df, vectors.ORDINAL
    ).tolist() == [[1], [2.5], [4]]

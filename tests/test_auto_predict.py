"""End-to-end tests. Each asserts that no fallback was used, since a fallback would mask a crash."""

import json
from dataclasses import replace

import numpy as np
import pytest

from foldwright import Dataset
from foldwright.__main__ import main
from tests import brute_force
from tests.brute_force import finite_or_none, one_hot_design, labelled_listings
from tests.support import column, read_rows, table


def test_cli_writes_submission_from_input_dir(spark, tmp_path, capsys):
    def make_csv_row(n):
        return f'{n:04}_01,{n % 9 - 4},"Größe ""{n % 4}""\nsecond line",{n % 5}'

    files = {
        "train.csv": [
            "guest id,Net.Weight,note,split,label",
            *(
                f"{make_csv_row(n)},{'leave' if n % 9 > 4 else 'stay'}"
                for n in range(200)
            ),
            make_csv_row(0),
        ],
        "test.csv": [
            "guest id,Net.Weight,note,split",
            make_csv_row(1007),
            make_csv_row(1008),
        ],
        "sample_submission.csv": [
            "guest id,label",
            "x,stay",
            "y,stay",
            "surplus,leave",
        ],
    }
    (tmp_path / "in/home/data").mkdir(parents=True)
    for name, lines in files.items():
        (tmp_path / "in/home/data" / name).write_text(
            "\r\n".join(lines), encoding="latin-1"
        )

    main([f"{tmp_path}/in", f"{tmp_path}/out", "--mode", "safe"])

    submission = (tmp_path / "out/submission.csv").read_text()
    assert submission == "guest id,label\n1007_01,leave\n1008_01,stay\nsurplus,leave\n"
    report = json.loads((tmp_path / "out/report.json").read_text())
    assert (report["task"], report["unlabelled_rows"], report["fallback_reason"]) == (
        "binary",
        1,
        None,
    )
    assert "safe_baseline" in capsys.readouterr().out


def make_shop_dataset(spark, target_expr, placeholder):
    """Build a small dataset with a target computed from ``n`` and a placeholder value in the template."""
    columns = [
        "id AS seq",
        "id AS line_id",
        "id % 10 AS n",
        "'shop' || id % 5 AS shop",
        f"{target_expr} AS answer",
    ]
    train_df = spark.range(400).selectExpr(*columns)
    template_df = spark.range(10).selectExpr(
        "id AS seq", "id AS line_id", f"{placeholder} AS answer"
    )
    return Dataset.of(
        train_df, train_df.where("seq < 10").drop("answer"), template_df, order_by="seq"
    )


def make_untrainable_dataset(spark, template_value):
    train_df = table(
        spark, "id bigint, remark string", [(n, f"text {n}") for n in range(30)]
    )
    return Dataset(
        train_df,
        table(spark, "id bigint", [(101,)]),
        table(spark, "id bigint, remark string", [(1, "tbd"), (2, template_value)]),
    )

import csv
import random

import pytest

from foldwright.errors import DatasetError
from foldwright.schema import ROW
from foldwright.sources.csv_reader import column_names, read_csv, read_records
from foldwright.sources.datasets import Dataset
from tests import brute_force
from tests.support import (
    NO_BROADCAST,
    assert_same_rows,
    column,
    read_rows,
    settings,
    table,
)


def make_malformed_csv(rng, length):
    """Generate random, deliberately malformed CSV text."""
    return "".join(
        rng.choices(
            ['"', '""', ",", "\n", "\r\n", "\r", "a", "é", "NA", " ", "\\"], k=length
        )
    )


@pytest.mark.parametrize(
    ("encoding", "split_bytes"), [("utf-8", 97), ("utf-8-sig", 1000), ("latin-1", 211)]
)
def test_reads_large_file_across_arbitrary_split_boundaries(
    spark, tmp_path, encoding, split_bytes
):
    rng = random.Random(split_bytes)
    header = "a,b,c,d\r\n"
    snippets = (make_malformed_csv(rng, rng.randrange(30)) + "\n" for _ in range(500))
    parseable = [
        snippet
        for snippet in snippets
        if brute_force.parse_csv((header + snippet).encode())
    ]
    parseable.insert(100, 'x,"' + "a field that spans many splits\n" * 100 + '"\n')
    content = (header + "".join(parseable)).encode(encoding)
    (tmp_path / "big [1].csv").write_bytes(content)

    small_batch_conf = {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    with settings(
        spark,
        {"spark.sql.files.maxPartitionBytes": str(split_bytes)} | small_batch_conf,
    ):
        rows = read_records(spark, f"{tmp_path}/big [1].csv").as_text().collect()

    assert sorted(rows) == [
        (row_no, *record)
        for row_no, record in enumerate(brute_force.parse_csv(content)[1], 1)
    ]


@pytest.mark.parametrize(
    ("parts", "problem"),
    [
        ([""], "no header"),
        (["\n\r\n"], "no header"),
        (['a\n"b\nc\n'], "unclosed"),
        (["a\n1,2\n"], "longer"),
        (["a\n", "b\n"], "different"),
    ],
)
def test_malformed_csv_raises_dataset_error(spark, tmp_path, parts, problem):
    for part_no, text in enumerate(parts):
        (tmp_path / f"{part_no}.csv").write_text(text)
    with pytest.raises(DatasetError, match=problem):
        read_csv(spark, str(tmp_path))


def test_infers_schema_from_all_values(spark, tmp_path):
    lines = [
        "whole,huge,real,flag,day,code,gone,late",
        "007,1,1e3,TRUE,2020-01-02,12_1,NA,1",
        " -4,9223372036854775808,-inf,false,,,,7d",
    ]
    (tmp_path / "t.csv").write_text("\n".join(lines))
    df = read_csv(spark, f"{tmp_path}/t.csv")
    assert [
        dtype for _, dtype in df.dtypes[1:]
    ] == "bigint double double boolean string string double string".split()
    assert sorted(df.collect()) == [
        (1, 7, 1.0, 1000.0, True, "2020-01-02", "12_1", None, "1"),
        (2, -4, 2.0**63, float("-inf"), False, None, None, None, "7d"),
    ]


def test_disambiguates_duplicate_column_names():
    assert column_names(["a", "A", "a", "", ROW]) == [
        "a",
        "A.1",
        "a.2",
        "Unnamed: 3",
        f"{ROW}.1",
    ]


def test_discovers_dataset_tables_by_file_name(spark, tmp_path):
    folder = tmp_path / "my 100% [data]"
    paths = [
        "train.csv",
        "data/set-old/train.csv",
        "data/set/train.csv",
        "data/a é/test.csv",
        "data/sample_submission.csv/0.csv",
    ]
    for path in paths:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(f"origin\n{path}\n")
    dataset = Dataset.from_csv_folder(spark, str(folder))
    assert [df.first().origin for df in vars(dataset).values()] == paths[2:]
    with pytest.raises(DatasetError, match="lacks test.csv, sample_submission.csv"):
        Dataset.from_csv_folder(spark, f"{folder}/data/set")


@pytest.fixture(scope="module")
def stored_files(data_dir):
    rows = [
        row
        for row in read_rows(data_dir, "bundle_files")
        if row["path"].endswith(".csv")
    ]
    return [
        (row["file_id"], row["content"], brute_force.parse_csv(row["content"]))
        for row in rows
    ]

"""Load datasets made up of a labelled training table, an unlabelled test table and a submission template."""

from collections.abc import Mapping
from dataclasses import dataclass
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession

from foldwright.concurrency import map_concurrently
from foldwright.errors import DatasetError
from foldwright.functions.sql import literal, struct
from foldwright.operators.cleaning import normalize_types
from foldwright.operators.frames import aggregate, create_local_table, project
from foldwright.schema import METADATA_COLUMNS, ROW
from foldwright.sources.csv_reader import read_csv
from foldwright.sources.files import HadoopFileSystem, escape_glob
from foldwright.workspace import materialize

# The file name of each table, and the search directories in priority order; "." matches any path.
FILE_NAMES = {
    "train": "train.csv",
    "test": "test.csv",
    "template": "sample_submission.csv",
}
ROOTS = ("home/data", "data", ".")


@dataclass(frozen=True)
class Dataset:
    """The train, test and template tables, each with ``_row`` and normalized column types."""

    train: DataFrame
    test: DataFrame
    template: DataFrame

    @classmethod
    def of(
        cls, train: DataFrame, test: DataFrame, template: DataFrame, order_by: str
    ) -> "Dataset":
        """Build a dataset from existing DataFrames. ``order_by`` names a unique integer column in all three."""
        return cls(
            *(
                normalize_types(with_row_order(df, order_by))
                for df in (train, test, template)
            )
        )

    @classmethod
    def from_csv_folder(cls, spark: SparkSession, base_dir: str) -> "Dataset":
        """Find and read the three tables. Each may be a single file or a directory of part files."""
        paths = _find_tables(spark, base_dir)
        return cls(
            *map_concurrently(
                spark,
                lambda path: materialize(read_csv(spark, f"{base_dir}/{path}")),
                paths,
            )
        )


def with_row_order(df: DataFrame, order_by: str) -> DataFrame:
    """Rename the unique integer column ``order_by`` to ``_row``."""
    if order_by not in df.columns:
        raise DatasetError(f"the table has no column {order_by}")
    reserved = [
        name
        for name in df.columns
        if name.lower() in METADATA_COLUMNS and name != order_by
    ]
    if reserved:
        raise DatasetError(f"these column names are reserved: {reserved}")
    return df.withColumnRenamed(order_by, ROW)


def locate_tables(
    files_df: DataFrame, key: str, extra_fields: Mapping[str, str]
) -> DataFrame:
    """For each ``key``, return the ``root`` directory and a struct per table with its ``path``, or null if missing.

    The root is the first of ``ROOTS`` that contains a CSV file. Within it, the first matching file is
    selected, comparing paths segment by segment. Both take one aggregation, regardless of file count.
    """
    when_clauses = " ".join(
        f"WHEN startswith(path, '{root}/') THEN {rank}"
        for rank, root in enumerate(ROOTS[:-1])
    )
    ranked_df = files_df.selectExpr(
        "*",
        f"CASE {when_clauses} ELSE {len(ROOTS) - 1} END AS rank",
        "split(path, '/') AS names",
    )
    candidate = struct(
        {"rank": "rank", "names": "names", "path": "path"} | dict(extra_fields)
    )
    agg_exprs = {
        "root_rank": f"min(if(endswith(path, '.csv'), rank, {len(ROOTS) - 1}))"
    }
    for role, name in FILE_NAMES.items():
        agg_exprs[role] = (
            f"min({candidate}) FILTER (WHERE element_at(names, -1) = '{name}')"
        )
    first_matches_df = aggregate(ranked_df, [key], agg_exprs)
    table_exprs = {
        role: f"if({role}.rank = root_rank, {role}, NULL)" for role in FILE_NAMES
    }
    return project(
        first_matches_df, [key], {"root": f"{literal(ROOTS)}[root_rank]"} | table_exprs
    )


def _find_tables(spark: SparkSession, base_dir: str) -> list[str]:
    fs = HadoopFileSystem(spark)
    if not fs.exists(base_dir):
        raise DatasetError(f"{base_dir} does not exist")
    file_uris = spark.read.load(
        escape_glob(base_dir), format="binaryFile", recursiveFileLookup=True
    ).inputFiles()
    depth = len(_path_segments(fs.qualified(base_dir)))
    paths = {
        _table_path(list(map(unquote, _path_segments(uri)[depth:])))
        for uri in file_uris
    }
    candidates_df = create_local_table(
        spark, ((0, path) for path in paths), "dataset int, path string"
    )
    tables = locate_tables(candidates_df, "dataset", {}).first()
    missing = [
        name
        for role, name in FILE_NAMES.items()
        if tables is None or tables[role] is None
    ]
    if missing:
        raise DatasetError(f"{base_dir} lacks {', '.join(missing)}")
    return [tables[role].path for role in FILE_NAMES]


def _path_segments(uri: str) -> list[str]:
    return [
        segment
        for segment in uri.removeprefix(f"{urlparse(uri).scheme}:").split("/")
        if segment
    ]


def _table_path(segments: list[str]) -> str:
    """Return a file's relative path, or its parent directory if it is one of a table's part files."""
    is_part_file = len(segments) > 1 and segments[-2] in FILE_NAMES.values()
    return "/".join(segments[:-1] if is_part_file else segments)

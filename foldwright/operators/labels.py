"""Encode target columns for training and decode predictions back to the original labels."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from foldwright.functions.flags import (
    OTHER,
    TRUE_FALSE,
    ZERO_ONE,
    format_boolean,
    parse_true_false,
)
from foldwright.functions.numbers import finite_or_null, number, parse_number
from foldwright.functions.sql import literal, quote
from foldwright.operators.frames import (
    aggregate,
    create_local_table,
    project,
    with_columns,
)
from foldwright.operators.lookup import FOUND, LookupTable, lookup_field
from foldwright.operators.ordering import with_running_sums
from foldwright.operators.quantiles import exact_quantiles
from foldwright.schema import LABEL
from foldwright.workspace import materialize_and_aggregate

BINARY = "binary"
MULTICLASS = "multiclass"
REGRESSION = "regression"


def nan_to_null(table: DataFrame, column: str) -> str:
    """Return a SQL expression for the column with NaN replaced by null."""
    return (
        number(quote(column))
        if dict(table.dtypes)[column] == "double"
        else quote(column)
    )


@dataclass(frozen=True)
class ClassTarget:
    """Label encoder that maps a classification target to integer codes.

    A true/false target is encoded as 1/0, ignoring case and surrounding whitespace. Other targets use
    their raw values as classes, indexed in lexicographic order, so 10 precedes 2. ``dictionary`` is a
    lookup table used for both encoding and decoding, so the number of classes is not limited.
    """

    value: str
    data_type: str
    class_count: int
    dictionary: LookupTable | None
    unlabelled_rows: int

    @classmethod
    def fit(cls, table: DataFrame, column: str) -> "ClassTarget":
        value = nan_to_null(table, column)
        data_type = dict(table.dtypes)[column]
        label_counts, stats = materialize_and_aggregate(
            aggregate(
                table, [f"CAST({value} AS STRING) AS text"], {"size": "count(*)"}
            ),
            classes="count(text)",
            truths=f"count({parse_true_false('text')})",
            unlabelled="coalesce(sum(size) FILTER (WHERE text IS NULL), 0)",
        )
        if stats["classes"] == stats["truths"]:
            return cls(value, data_type, 2, None, stats["unlabelled"])
        classes = label_counts.where("text IS NOT NULL").selectExpr(
            "0 AS key_no", "text"
        )
        ranked = with_running_sums(classes, "key_no", ["text"], {"rank": "1"})
        keys = "explode(array('text ' || text, 'code ' || (rank - 1))) AS key"
        dictionary = LookupTable.of(
            ranked.selectExpr("key_no", keys, "int(rank - 1) AS code", "text")
        )
        return cls(value, data_type, stats["classes"], dictionary, stats["unlabelled"])

    @property
    def task(self) -> str:
        return BINARY if self.class_count == 2 else MULTICLASS

    def classes(self, spark: SparkSession) -> DataFrame:
        """Return one row per class with its integer ``code`` and string ``label``."""
        if self.dictionary is None:
            return create_local_table(
                spark, enumerate(["False", "True"]), "code int, label string"
            )
        return self.dictionary.entries.where("startswith(key, 'code ')").selectExpr(
            "code", "text AS label"
        )

    def with_labels(self, table: DataFrame) -> DataFrame:
        """Add ``_label``: the row's class code, or null for an unlabelled row."""
        if self.dictionary is None:
            return with_columns(table, {LABEL: parse_true_false(self.value)})
        joined = self.dictionary.attach(
            table, [f"'text ' || CAST({self.value} AS STRING)"]
        )
        return project(joined, table.columns, {LABEL: lookup_field(0, "code")})

    def with_classes(
        self, table: DataFrame, code: str, output: str, template_format: str = OTHER
    ) -> DataFrame:
        """Decode ``code`` to the template's boolean format, if any, or to its training label (null if unknown)."""
        if template_format == ZERO_ONE:
            return with_columns(table, {output: f"bigint({code})"})
        if template_format == TRUE_FALSE or self.dictionary is None:
            return with_columns(table, {output: format_boolean(f"{code} = 1")})
        joined = self.dictionary.attach(table, [f"'code ' || int({code})"])
        return with_columns(
            joined, {output: f"CAST({lookup_field(0, 'text')} AS {self.data_type})"}
        ).drop(FOUND)


@dataclass(frozen=True)
class NumericTarget:
    """Regression target that imputes missing or invalid values with the exact median of the valid ones."""

    value: str
    median: float | None

    task = REGRESSION
    class_count = 0
    unlabelled_rows = 0

    @classmethod
    def fit(cls, table: DataFrame, column: str) -> "NumericTarget":
        is_string = dict(table.dtypes)[column] == "string"
        value = (
            parse_number(quote(column)) if is_string else finite_or_null(quote(column))
        )
        (median,) = exact_quantiles(table, [(value, 0.5)])
        return cls(value, median)

    @property
    def label(self) -> str:
        return f"coalesce({self.value}, {literal(self.median)})"

    def with_labels(self, table: DataFrame) -> DataFrame:
        return with_columns(table, {LABEL: self.label})


Target = ClassTarget | NumericTarget

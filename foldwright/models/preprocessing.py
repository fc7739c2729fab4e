"""Convert named columns to model features through imputation, scaling and categorical encoding."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from foldwright.concurrency import run_concurrently
from foldwright.functions.numbers import finite_or_null
from foldwright.functions.sql import array, literal, quote
from foldwright.models.fitted_rows import SubsetReader
from foldwright.models.scaling import NumericScale, fit_numeric_scales
from foldwright.models.vectors import NUMBERS, ORDINALS, SLOTS, Packer
from foldwright.models.vocabulary import CODES, Vocabulary
from foldwright.operators.frames import create_local_table, project, with_columns
from foldwright.schema import metadata_columns, numeric_columns, text_columns

CATEGORIES = "_categories"
# Slot kinds in the one-hot vector: a standardised numeric feature, one category, or all of a column's rare categories.
NUMBER = "number"
CATEGORY = "category"
RARE = "rare"


@dataclass(frozen=True)
class Inputs:
    """A model's numeric and categorical input columns."""

    numbers: Sequence[str]
    categories: Sequence[str]

    @classmethod
    def all_of(cls, df: DataFrame) -> "Inputs":
        return cls(numeric_columns(df), text_columns(df))

    @property
    def width(self) -> int:
        return len(self.numbers) + len(self.categories)

    def gather(self, df: DataFrame, *passthrough_columns: str) -> "Gathered":
        arrays = {
            NUMBERS: array(
                (finite_or_null(quote(name)) for name in self.numbers), "double"
            ),
            CATEGORIES: array(map(quote, self.categories), "string"),
        }
        return Gathered(
            self, project(df, [*metadata_columns(df), *passthrough_columns], arrays)
        )


@dataclass(frozen=True)
class Gathered:
    """Rows with their inputs packed into two array columns, which keeps query plans small for any input count."""

    inputs: Inputs
    rows: DataFrame

    @property
    def numbers(self) -> dict[str, str]:
        return {
            name: f"get({NUMBERS}, {index})"
            for index, name in enumerate(self.inputs.numbers)
        }

    @property
    def categories(self) -> dict[str, str]:
        return {
            name: f"get({CATEGORIES}, {index})"
            for index, name in enumerate(self.inputs.categories)
        }


@dataclass(frozen=True)
class Preprocessor:
    """Preprocessing fitted independently on each training subset, using shared scans."""

    inputs: Inputs
    scales: list[list[NumericScale | None]]
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls,
        assembled: Gathered,
        subsets: Sequence[str] = ("true",),
        *,
        known_gaps_only: bool = False,
    ) -> "Preprocessor":
        """Fit on each subset, given as a SQL predicate on ``_fold``. The first subset must contain all the others."""
        df = assembled.rows
        numeric_exprs = list(assembled.numbers.values())
        scales, vocabulary = run_concurrently(
            df.sparkSession,
            lambda: fit_numeric_scales(
                df,
                numeric_exprs,
                subsets,
                known_gaps_only=known_gaps_only,
                together=NUMBERS,
            ),
            lambda: Vocabulary.fit(df, list(assembled.categories.values()), subsets),
        )
        return cls(assembled.inputs, scales, vocabulary)

    def transform(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        """Encode new rows for the first subset's ``packer``."""
        return self.encode(self.look_up(self.inputs.gather(df, *passthrough_columns)))

    def look_up(self, assembled: Gathered) -> DataFrame:
        """Replace the categories with their vocabulary entries, which are shared by all subsets."""
        return self.vocabulary.attach(
            assembled.rows, list(assembled.categories.values())
        ).drop(CATEGORIES)

    def encode(self, codes_df: DataFrame, subset: int = 0) -> DataFrame:
        """Replace the vocabulary entries with the ordinal and slot columns that the subset's ``packer`` reads."""
        codes = {
            ORDINALS: self.vocabulary.ordinals(subset),
            SLOTS: self.vocabulary.slots(subset),
        }
        return with_columns(codes_df, codes).drop(CODES)

    def packer(self, subset: int = 0) -> Packer:
        return Packer.of(self.scales[subset], self.vocabulary.codes[subset])

    def reader(self, subset: int) -> SubsetReader:
        return SubsetReader.of(
            subset, self.packer(subset), self.vocabulary.codes[subset]
        )

    def categories(self) -> DataFrame:
        """Return one row per observed ``subset``, ``column_name`` and ``category``.

        Each row has the one-hot ``slot`` and the ``is_rare`` and ``is_mode`` flags.
        """
        offsets = array(
            array(map(str, self.packer(subset).first_slots), "bigint")
            for subset in range(len(self.scales))
        )
        columns = {
            "column_name": f"{array(map(literal, self.inputs.categories), 'string')}[key_no]",
            "category": "key",
            "slot": f"{offsets}[subset][key_no] + slot",
        }
        return project(
            self.vocabulary.categories(), ["subset", "is_rare", "is_mode"], columns
        )

    def slot_names(self) -> DataFrame:
        """Return the ``kind``, ``column_name`` and nullable ``category`` of each ``slot`` used by each ``subset``."""
        numeric_rows = [
            (subset, slot, name, NUMBER, None)
            for subset, scales in enumerate(self.scales)
            for slot, name in enumerate(
                name for name, scale in zip(self.inputs.numbers, scales) if scale
            )
        ]
        slot_exprs = {
            "kind": f"if(is_rare, '{RARE}', '{CATEGORY}')",
            "category": "if(is_rare, NULL, category)",
        }
        indicators_df = project(
            self.categories(), ["subset", "slot", "column_name"], slot_exprs
        ).distinct()
        schema = (
            "subset int, slot bigint, column_name string, kind string, category string"
        )
        return create_local_table(
            indicators_df.sparkSession, numeric_rows, schema
        ).union(indicators_df)

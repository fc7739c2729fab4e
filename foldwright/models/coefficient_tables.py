"""Binary logistic regression models stored as human-readable coefficient tables and scored with joins."""

from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from foldwright.concurrency import run_concurrently
from foldwright.functions.numbers import finite_or_null
from foldwright.functions.sql import literal, quote
from foldwright.models.linear_solver import Solution
from foldwright.models.preprocessing import CATEGORY, NUMBER, RARE, Preprocessor
from foldwright.models.sharded_solver import ShardedSolution
from foldwright.operators.frames import aggregate, create_local_table, melt, project
from foldwright.operators.lookup import salted_left_join
from foldwright.schema import FOLD, ROW
from foldwright.sources.files import escape_glob

INTERCEPT = "intercept"

_WEIGHTS_SCHEMA = (
    "model string, subset int, slot bigint, row_count bigint, coefficient double"
)
_PREPROCESSING_SCHEMA = "fold int, column_name string, fill_number double, mean double, deviation double, fill_category string"


@dataclass(frozen=True)
class CoefficientTables:
    """The tables needed to score rows for any number of models and folds.

    ``terms`` has one row per ``model``, ``fold`` and term, with its ``kind``, ``column_name``, ``category``,
    ``row_count`` (training rows where the term is active), ``coefficient`` and ``odds_ratio``.
    ``preparation`` holds the imputation and scaling parameters per fold and column. ``rare_categories``
    lists the values grouped into each column's rare term, to distinguish them from unseen categories.
    """

    terms: DataFrame
    preparation: DataFrame
    rare_categories: DataFrame

    @classmethod
    def of(
        cls,
        preprocessor: Preprocessor,
        fold_by_subset: Mapping[int, int],
        solutions: Mapping[tuple[str, int], Solution | ShardedSolution],
    ) -> "CoefficientTables":
        """Build the tables from solutions keyed by model name and preprocessor subset index."""
        spark = preprocessor.vocabulary.table.entries.sparkSession
        fold_expr = {
            "fold": f"map_from_arrays({literal(list(fold_by_subset))}, {literal(list(fold_by_subset.values()))})[subset]"
        }
        weights = [
            solution.table(spark).selectExpr(
                literal(model), f"int({subset})", "slot", "row_count", "weights[0]"
            )
            for (model, subset), solution in solutions.items()
        ]
        weights = reduce(
            DataFrame.union, weights, create_local_table(spark, [], _WEIGHTS_SCHEMA)
        )
        named_weights_df = weights.join(
            preprocessor.slot_names(), ["subset", "slot"], "left"
        )
        term_exprs = {"kind": f"coalesce(kind, '{INTERCEPT}')"}
        term_exprs |= {
            name: f"coalesce({name}, '')" for name in ("column_name", "category")
        }
        stat_exprs = {
            "row_count": "row_count",
            "coefficient": "coefficient",
            "odds_ratio": "exp(coefficient)",
        }

        categories_df = preprocessor.categories()
        numeric_columns = preprocessor.inputs.numbers
        scaling_rows = [
            (
                fold_by_subset[subset],
                name,
                scale.fill,
                scale.mean,
                scale.deviation,
                None,
            )
            for subset in fold_by_subset
            for name, scale in zip(numeric_columns, preprocessor.scales[subset])
            if scale
        ]
        key_exprs = fold_expr | {"column_name": "column_name"}
        modes_df = project(
            categories_df.where("is_mode"),
            [],
            key_exprs | {"fill_category": "category"},
        )
        return cls(
            project(named_weights_df, ["model"], fold_expr | term_exprs | stat_exprs),
            create_local_table(spark, scaling_rows, _PREPROCESSING_SCHEMA).unionByName(
                modes_df, allowMissingColumns=True
            ),
            project(
                categories_df.where("is_rare"), [], key_exprs | {"category": "category"}
            ),
        )

    def write(self, path: str) -> None:
        write_tasks = (
            partial(df.write.parquet, f"{path}/{name}")
            for name, df in vars(self).items()
        )
        run_concurrently(self.terms.sparkSession, *write_tasks)

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "CoefficientTables":
        return cls(
            *(
                spark.read.parquet(escape_glob(f"{path}/{field.name}"))
                for field in fields(cls)
            )
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Return ``_row, model, probability`` for each model in the row's ``_fold``. No task loads a whole model."""
        # Safe to collect: the preparation table has one row per fold and column, regardless of input size.
        is_numeric_by_column = dict(
            self.preparation.selectExpr("column_name", "mean IS NOT NULL")
            .distinct()
            .collect()
        )
        value_exprs = {
            name: (
                {"number": finite_or_null(quote(name))}
                if is_numeric
                else {"text": quote(name)}
            )
            for name, is_numeric in is_numeric_by_column.items()
        }
        melted_df = melt(
            df,
            [ROW, FOLD],
            "column_name",
            value_exprs | {"": {}},
            "number double, text string",
        )
        melted_df = melted_df.withColumnRenamed(FOLD, "fold")
        prepared_df = melted_df.join(
            broadcast(self.preparation), ["fold", "column_name"], "left"
        )
        input_exprs = {
            "term": _term_key_expr("coalesce(text, fill_category, '')"),
            "input": "if(mean IS NULL, 1, nanvl((coalesce(number, fill_number) - mean) / deviation, 0))",
        }
        joined_df = salted_left_join(
            project(prepared_df, [ROW], input_exprs),
            self._coefficients_by_term(),
            "term",
        )
        exploded_df = joined_df.selectExpr(ROW, "input", "inline(coefficients)")
        return aggregate(
            exploded_df,
            [ROW, "model"],
            {"probability": "1 / (1 + exp(-sum(input * coefficient)))"},
        )

    def _coefficients_by_term(self) -> DataFrame:
        """Return one row per term key with the coefficients from all models."""
        rare_terms_df = self.terms.where(f"kind = '{RARE}'").drop("category")
        expanded_rare_df = self.rare_categories.join(
            broadcast(rare_terms_df), ["fold", "column_name"]
        )
        terms_df = self.terms.where(
            f"kind IN ('{INTERCEPT}', '{NUMBER}', '{CATEGORY}')"
        ).unionByName(expanded_rare_df)
        agg_exprs = {"coefficients": "collect_list(struct(model, coefficient))"}
        return aggregate(terms_df, [f"{_term_key_expr('category')} AS term"], agg_exprs)


def _term_key_expr(category_expr: str) -> str:
    return f"concat_ws(':', fold, length(column_name), column_name, {category_expr})"

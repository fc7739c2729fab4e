"""``pyspark.ml`` pipeline stages for feature synthesis and preprocessing, for use before any MLlib estimator.

Input DataFrames must have ``_row`` (see ``with_row_order``). Fitted pipelines support standard ML persistence.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator, Model
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
)
from pyspark.sql import DataFrame

from foldwright.features.steps import FeatureModel
from foldwright.features.synthesis import ALL_FEATURES, FeatureSettings, fit_features
from foldwright.models.preprocessing import Inputs, Preprocessor
from foldwright.models.vectors import NUMBERS, ONE_HOT, ORDINALS, SLOTS
from foldwright.sources.artifacts import load_artifact, save_artifact


class FeatureSynthesizer(Estimator):
    """Replaces the input columns with features selected from the data, leaving ``passthrough_columns`` unchanged."""

    def __init__(
        self,
        passthrough_columns: Sequence[str] = (),
        settings: FeatureSettings = ALL_FEATURES,
    ) -> None:
        super().__init__()
        self.carried = list(passthrough_columns)
        self.settings = settings

    def _fit(self, dataset: DataFrame) -> "FittedStage":
        return FittedStage(
            fit_features(dataset.drop(*self.carried), self.settings), self.carried
        )


class InputAssembler(Estimator):
    """Replaces the input columns with a ``features`` vector, leaving ``passthrough_columns`` unchanged."""

    def __init__(
        self, passthrough_columns: Sequence[str] = (), layout: str = ONE_HOT
    ) -> None:
        super().__init__()
        self.carried = list(passthrough_columns)
        self.layout = layout

    def _fit(self, dataset: DataFrame) -> "FittedStage":
        inputs = Inputs.all_of(dataset.drop(*self.carried))
        return FittedStage(
            FittedAssembler(Preprocessor.fit(inputs.gather(dataset)), self.layout),
            self.carried,
        )


@dataclass(frozen=True)
class FittedAssembler:
    preprocessor: Preprocessor
    layout: str

    def transform(self, df: DataFrame, *passthrough_columns: str) -> DataFrame:
        encoded_df = self.preprocessor.transform(df, *passthrough_columns)
        vectors = self.preprocessor.packer().vectors(self.layout)
        return encoded_df.withColumn("features", vectors).drop(NUMBERS, ORDINALS, SLOTS)


class FittedStage(Model, DefaultParamsReadable, DefaultParamsWritable):
    """The fitted model for either estimator. Passthrough columns, such as the label, are optional at transform time."""

    def __init__(
        self,
        fitted: FeatureModel | FittedAssembler | None = None,
        passthrough_columns: Sequence[str] = (),
    ) -> None:
        super().__init__()
        self.fitted = fitted
        self.carried = passthrough_columns

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.fitted.transform(
            dataset, *(name for name in self.carried if name in dataset.columns)
        )

    def write(self) -> DefaultParamsWriter:
        return _StageWriter(self)

    @classmethod
    def read(cls) -> DefaultParamsReader:
        return _StageReader(cls)


class _StageWriter(DefaultParamsWriter):
    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        save_artifact(
            self.sparkSession, [self.instance.fitted, self.instance.carried], path
        )


class _StageReader(DefaultParamsReader):
    def load(self, path: str) -> FittedStage:
        stage = super().load(path)
        stage.fitted, stage.carried = load_artifact(self.sparkSession, path)
        return stage

"""Training inputs and model size limits shared by all learners."""

import math
from dataclasses import dataclass

from pyspark.sql import SparkSession

from foldwright.errors import ModellingError
from foldwright.models.fitted_rows import SubsetReader
from foldwright.models.vectors import Packer
from foldwright.operators.blocks import Blocks

# Training partitions are sized by cell count. Per-row overhead is roughly equivalent to this many cells.
_ROW_OVERHEAD_CELLS = 40
_MIN_PARTITION_CELLS = 2**19
_MAX_PARTITION_CELLS = 2**24
MIN_BINNED_PARTITION_CELLS = 2**23
# Margin for a class with no training rows, low enough that its probability underflows to zero.
_ABSENT_CLASS_MARGIN = -1000.0


@dataclass(frozen=True)
class ModelSizes:
    """Upper bounds on the number and depth of trees. The defaults are effectively unlimited."""

    trees: int = 10_000
    forest_depth: int = 30
    extra_depth: int | None = None
    rounds: int = 10_000
    boost_depth: int = 30

    @classmethod
    def parse(cls, text: str) -> "ModelSizes":
        """Parse limits from a string such as ``trees=50,rounds=80``."""
        pairs = (item.partition("=") for item in text.split(",") if item.strip())
        return cls(**{name.strip(): int(limit) for name, _, limit in pairs})


DEFAULT_MODEL_SIZES = ModelSizes()


@dataclass(frozen=True)
class LabelSummary:
    """A summary of the training labels. ``class_sizes`` is empty for a regression target."""

    row_count: int
    class_sizes: list[int]
    mean: float = 0.0
    deviation: float = 0.0

    @property
    def class_count(self) -> int:
        return len(self.class_sizes)

    @property
    def output_count(self) -> int:
        return self.class_count if self.class_count > 2 else 1

    @property
    def base_margins(self) -> list[float]:
        """The best constant prediction: the mean (regression), log odds (binary) or log class priors (multiclass)."""
        if not self.class_count:
            return [self.mean]
        log_priors = [
            math.log(size / self.row_count) if size else _ABSENT_CLASS_MARGIN
            for size in self.class_sizes
        ]
        return [log_priors[1] - log_priors[0]] if self.class_count == 2 else log_priors

    def require_learnable(self) -> None:
        if self.row_count == 0:
            raise ModellingError("no labelled rows")
        if sum(size > 0 for size in self.class_sizes) == 1:
            raise ModellingError("the labelled rows hold only one class")


@dataclass(frozen=True)
class TrainingSet:
    """A subset of the stored training rows, and the number of cluster ``cores`` allocated to it."""

    blocks: Blocks
    reader: SubsetReader
    labels: LabelSummary
    cores: int = 1

    @property
    def spark(self) -> SparkSession:
        return self.blocks.table.sparkSession

    @property
    def packer(self) -> Packer:
        return self.reader.packer

    @property
    def partitions(self) -> int:
        """The partition count after binning, when each cell takes one byte."""
        column_count = len(self.packer.fill) + len(self.packer.slot_counts)
        return partition_count(
            self.labels.row_count, column_count, self.cores, MIN_BINNED_PARTITION_CELLS
        )


def partition_count(
    row_count: int, column_count: int, cores: int, min_cells: int = _MIN_PARTITION_CELLS
) -> int:
    """Return the number of partitions needed for each to fit in memory, adding more only to use idle cores."""
    cell_count = max(row_count, 1) * (column_count + _ROW_OVERHEAD_CELLS)
    return max(
        math.ceil(cell_count / _MAX_PARTITION_CELLS),
        min(math.ceil(cell_count / min_cells), cores),
    )

"""Candidate learners and their hyperparameters for each task type."""

from dataclasses import dataclass, replace

from foldwright.models.boosting import Boosting
from foldwright.models.extra_trees import ExtraTrees
from foldwright.models.linear import Logistic, Ridge
from foldwright.models.random_forest import RandomForest
from foldwright.models.trees import TreeParams
from foldwright.operators.labels import BINARY, MULTICLASS, REGRESSION

Learner = Logistic | Ridge | RandomForest | ExtraTrees | Boosting

_DEEP_TREE_PARAMS = TreeParams(max_depth=30)
_SHALLOW_TREE_PARAMS = TreeParams(max_depth=3, min_leaf_rows=1)

LOGISTIC_BINARY = Logistic("logistic_binary", c=1.2, max_iterations=2000)
LOGISTIC_BALANCED = Logistic(
    "logistic_balanced", c=0.9, max_iterations=2200, balanced=True
)
LOGISTIC_MULTICLASS = Logistic("logistic_multiclass", c=1.0, max_iterations=2000)
RIDGE = Ridge("ridge_regression", alpha=1.0)
EXTRA_TREES_CLASSIFIER = ExtraTrees("extra_trees_classifier", trees=500)
EXTRA_TREES_REGRESSOR = ExtraTrees("extra_trees_regressor", trees=500)
RANDOM_FOREST = RandomForest(
    "random_forest_binary", trees=480, max_depth=18, min_leaf_rows=2
)
HIST_BOOST_BINARY = Boosting(
    "hist_boost_binary", 0.06, 320, TreeParams(max_depth=8, leaf_penalty=0.05)
)
HIST_BOOST_BINARY_ALT = Boosting(
    "hist_boost_binary_alt", 0.045, 380, TreeParams(max_depth=10, leaf_penalty=0.08)
)
HIST_BOOST_MULTICLASS = Boosting("hist_boost_multiclass", 0.1, 320, _DEEP_TREE_PARAMS)
HIST_BOOST_REGRESSOR = Boosting("hist_boost_regressor", 0.1, 320, _DEEP_TREE_PARAMS)
GRADIENT_BOOST_BINARY = Boosting(
    "gradient_boost_binary", 0.05, 360, _SHALLOW_TREE_PARAMS
)
GRADIENT_BOOST_MULTICLASS = Boosting(
    "gradient_boost_multiclass", 0.05, 340, _SHALLOW_TREE_PARAMS
)
GRADIENT_BOOST_REGRESSOR = Boosting(
    "gradient_boost_regressor", 0.05, 360, _SHALLOW_TREE_PARAMS
)

# Candidates eligible for early stopping during model search.
HISTOGRAM_BOOSTERS = {
    learner.name
    for learner in (
        HIST_BOOST_BINARY,
        HIST_BOOST_BINARY_ALT,
        HIST_BOOST_MULTICLASS,
        HIST_BOOST_REGRESSOR,
    )
}

# Per task type: the base learners that are always tried, and the extra learners for medium-sized tables.
_CANDIDATES = {
    BINARY: (
        [
            LOGISTIC_BINARY,
            LOGISTIC_BALANCED,
            EXTRA_TREES_CLASSIFIER,
            HIST_BOOST_BINARY,
            HIST_BOOST_BINARY_ALT,
        ],
        [RANDOM_FOREST, GRADIENT_BOOST_BINARY],
    ),
    MULTICLASS: (
        [LOGISTIC_MULTICLASS, EXTRA_TREES_CLASSIFIER, HIST_BOOST_MULTICLASS],
        [GRADIENT_BOOST_MULTICLASS],
    ),
    REGRESSION: (
        [RIDGE, EXTRA_TREES_REGRESSOR, HIST_BOOST_REGRESSOR],
        [GRADIENT_BOOST_REGRESSOR],
    ),
}

# Tree and round counts in fast mode.
_FAST_TREES = 260
_FAST_ROUNDS = {
    HIST_BOOST_BINARY: 180,
    HIST_BOOST_BINARY_ALT: 220,
    HIST_BOOST_MULTICLASS: 180,
    HIST_BOOST_REGRESSOR: 180,
    GRADIENT_BOOST_BINARY: 260,
    GRADIENT_BOOST_MULTICLASS: 240,
    GRADIENT_BOOST_REGRESSOR: 260,
}


@dataclass(frozen=True)
class SizeGate:
    """Maximum training table size for which an optional learner or step is enabled."""

    rows: int
    columns: int

    def admits(self, row_count: int, column_count: int) -> bool:
        return row_count <= self.rows and column_count <= self.columns


MEDIUM_TABLE_LIMITS = SizeGate(rows=50_000, columns=1_200)


def standard_candidates(task: str, is_medium: bool) -> list[Learner]:
    default_learners, extra_learners = _CANDIDATES[task]
    return default_learners + (extra_learners if is_medium else [])


def fast_candidates(task: str, is_medium: bool) -> list[Learner]:
    return [
        _to_fast_variant(learner) for learner in standard_candidates(task, is_medium)
    ]


def safe_candidates(task: str, is_medium: bool) -> list[Learner]:
    """Return a single linear learner with regularisation strength 1."""
    linear = standard_candidates(task, is_medium)[0]
    return [
        (
            replace(linear, c=1.0, max_iterations=1500)
            if isinstance(linear, Logistic)
            else linear
        )
    ]


def _to_fast_variant(learner: Learner) -> Learner:
    if isinstance(learner, Boosting):
        return replace(learner, rounds=_FAST_ROUNDS[learner])
    return (
        replace(learner, trees=_FAST_TREES)
        if isinstance(learner, RandomForest | ExtraTrees)
        else learner
    )

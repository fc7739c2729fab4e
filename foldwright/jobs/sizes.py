"""Default model sizes for jobs. Pass ``ModelSizes()`` or ``Settings()`` for full-size models."""

from dataclasses import replace

from foldwright.models.training import ModelSizes
from foldwright.plans.recipes import Settings

SMALL_MODEL_SIZES = ModelSizes(trees=20, extra_depth=14, rounds=20)
# Model selection jobs fit dozens of models, so they also use shallower trees.
SEARCH_SIZES = replace(SMALL_MODEL_SIZES, forest_depth=8, boost_depth=4)

SAFE_RUN = Settings("safe")
FAST_RUN = Settings("fast", sizes=SEARCH_SIZES)
STANDARD_RUN = Settings("standard", sizes=SEARCH_SIZES)

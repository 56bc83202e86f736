"""Market-basket analysis and product recommendations on Apache Spark."""

import sys

from pyspark import cloudpickle

from basketweave.operators.catalog import Catalog
from basketweave.operators.history import History
from basketweave.operators.model import Model
from basketweave.operators.recommender import Recommender
from basketweave.operators.rules import rules_from_lists
from basketweave.operators.serving import StoreRanges
from basketweave.settings import AffinityWeights, ListLimits, ModelSettings, Thresholds

# Pickle task functions by value so the package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "AffinityWeights",
    "Catalog",
    "History",
    "ListLimits",
    "Model",
    "ModelSettings",
    "Recommender",
    "StoreRanges",
    "Thresholds",
    "rules_from_lists",
]

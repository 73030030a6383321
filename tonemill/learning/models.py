"""The four supported classifiers, with their default hyperparameters and tuning grids."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression

from tonemill.learning.count_boosting import CountBoosting, validate_ensembles
from tonemill.learning.forests import validate_forests
from tonemill.learning.stored_forest import SparseForestClassifier, SparseTreeClassifier
from tonemill.operators.splits import DEFAULT_SEED

LABEL_INDEX_COL = "label_index"


def random_forest(
    max_depth: int = 20, trees: int = 10, seed: int = DEFAULT_SEED, memory_mb: int = 256
) -> Estimator:
    """Build a random forest. A higher ``memory_mb`` allows more node splits per data pass."""
    return SparseForestClassifier(
        labelCol=LABEL_INDEX_COL,
        numTrees=trees,
        maxDepth=max_depth,
        maxMemoryInMB=memory_mb,
        # Cache each row's node ids to avoid sending the trees to the executors on every pass.
        cacheNodeIds=True,
        seed=seed,
    )


def logistic_regression(penalty: float = 0.1, iterations: int = 10) -> Estimator:
    """Build a multinomial logistic regression on standardised features, with an L2 ``penalty``."""
    return LogisticRegression(
        labelCol=LABEL_INDEX_COL,
        family="multinomial",
        regParam=penalty,
        maxIter=iterations,
    )


def boosted_trees(
    max_depth: int = 10, rounds: int = 10, seed: int = DEFAULT_SEED
) -> Estimator:
    """Build a gradient-boosted tree classifier with one tree per boosting round."""
    return CountBoosting(
        GBTClassifier(
            labelCol=LABEL_INDEX_COL, maxDepth=max_depth, maxIter=rounds, seed=seed
        )
    )


def decision_tree(max_depth: int = 10, seed: int = DEFAULT_SEED) -> Estimator:
    """Build a decision tree classifier."""
    return SparseTreeClassifier(labelCol=LABEL_INDEX_COL, maxDepth=max_depth, seed=seed)


@dataclass(frozen=True)
class ModelSpec:
    """A classifier type: ``build`` creates the estimator and ``grid`` is its hyperparameter grid.

    ``validate_together`` takes training data, candidates as (feature size, estimator) pairs, and
    folds. It returns F1 scores for the candidates and folds too expensive to fit individually.
    """

    name: str
    build: Callable[..., Estimator]
    grid: Mapping[str, Sequence]
    validate_together: Callable[..., dict[tuple[int, int], float]] | None = None


RANDOM_FOREST = ModelSpec(
    "random_forest", random_forest, {"max_depth": (20, 30)}, validate_forests
)
LOGISTIC_REGRESSION = ModelSpec(
    "logistic_regression", logistic_regression, {"penalty": (0.1, 0.01)}
)
BOOSTED_TREES = ModelSpec(
    "boosted_trees",
    boosted_trees,
    {"max_depth": (5, 10), "rounds": (10, 100)},
    validate_ensembles,
)
DECISION_TREE = ModelSpec("decision_tree", decision_tree, {"max_depth": (5, 10)})

# Listed in order of preference, which breaks ties between equally accurate models.
ALL_MODEL_SPECS = (LOGISTIC_REGRESSION, RANDOM_FOREST, BOOSTED_TREES, DECISION_TREE)

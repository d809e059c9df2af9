"""Default model hyperparameters used by the jobs."""

from stopcast.models.boosting import GradientBoosting
from stopcast.models.forest import RandomForest

DEEP_FOREST = RandomForest(n_trees=100, depth=30)
DEPTH10_FOREST = RandomForest(n_trees=100, depth=10)
TUNED_FOREST = RandomForest(n_trees=117, depth=18, min_leaf=2, min_split=6)

GRADIENT_BOOSTING = GradientBoosting(n_trees=100, depth=5, rate=0.1)
REGULARIZED_BOOSTING = GradientBoosting(n_trees=100, depth=5, rate=0.3, l2=1.0)

"""Early stopping on logged loss curves."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import aggregate, array, coalesce, lit, struct, when

# Boosting stops after this many consecutive trees without a lower validation loss.
EARLY_STOPPING_PATIENCE = 150


def early_stopping(
    curve: Column | str, patience: int = EARLY_STOPPING_PATIENCE
) -> Column:
    """Walk an array of losses, one per tree count, until `patience` of them bring no improvement.

    Returns a struct of `best_iteration` (from 1; the earliest of equal minima), `best_rmse`,
    `trees_used` and `stopped_early`. Null and NaN losses never improve, and the first two fields
    are null if no loss does.
    """

    def state(walked: Column, best_at: Column, best: Column) -> Column:
        return struct(
            walked.alias("walked"), best_at.alias("best_at"), best.alias("best")
        )

    def has_stopped(walk: Column) -> Column:
        return walk.walked - walk.best_at >= patience

    def step(walk: Column, loss: Column) -> Column:
        position = walk.walked + 1
        return (
            when(has_stopped(walk), walk)
            .when(loss < walk.best, state(position, position, loss))
            .otherwise(state(position, walk.best_at, walk.best))
        )

    def outcome(walk: Column) -> Column:
        return struct(
            when(walk.best_at > 0, walk.best_at).alias("best_iteration"),
            when(walk.best_at > 0, walk.best).alias("best_rmse"),
            walk.walked.alias("trees_used"),
            has_stopped(walk).alias("stopped_early"),
        )

    # Every number, infinity included, is below NaN, so the first usable loss improves on it.
    zero = lit(0).cast("long")
    start = state(zero, zero, lit(float("nan")))
    return aggregate(coalesce(curve, array()), start, step, outcome)

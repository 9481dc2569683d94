"""Mix sources by target weight, matching token targets exactly where document lengths allow.

Each source is repeated for as many full epochs as fit in its target. The remainder is a subset-sum
problem over document lengths: documents are counted by exact length, a bounded knapsack decides how
many of each length to select, and a seeded hash decides which ones. Planning uses only the counts.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    greatest,
    isnan,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    sequence,
    struct,
    xxhash64,
)

from shoalcast.llm.frames import skew_safe_lookup, pack_columns, unpack_columns
from shoalcast.sources.scratch import freeze

MAX_EPOCHS = 3

# Tokens reserved for the first knapsack attempt. The rest are allocated proportionally by length.
KNAPSACK_TOKENS = 1 << 15

# Approximate bucket size when ranking a (source, length) stratum. Each bucket is ranked by one task.
ROWS_PER_LOT = 256

_CLASS = ["origin", "size"]


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source: str = "source"
) -> DataFrame:
    """Assign each distinct `source` a `weight` round-robin, in code point order with nulls last."""
    sources = docs.select(col(source).alias("source")).distinct()
    weight_idx = (
        row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    ) % len(weight_cycle)
    return sources.withColumn(
        "weight", lit([float(weight) for weight in weight_cycle])[weight_idx]
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    budget_fraction: float = 1.0,
    max_epochs: int = MAX_EPOCHS,
    seed: int = 0,
    doc_id: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Add `source_size`, `target` and `copies` (the row's repeat count in the mix) to every row.

    The budget is `budget_fraction` of the total size, allocated according to the `source` and
    `weight` columns of `weights`. Each target is capped at `max_epochs` times its source's size, and
    the excess is redistributed to the other sources by weight. After full epochs, the sampled subset
    brings each source as close as possible to its rounded target. The sample depends on IDs, sizes
    and the seed, not on row order or partitioning.

    Null is treated as a regular source, and a source without a positive weight gets no budget. Null
    or negative sizes count as 0; such rows are included once per full epoch. Rows with duplicate
    IDs, including null, are separate documents: if they also share a source and size, the number
    selected is deterministic, but which ones is not. Empty input produces empty output. Input
    columns that share a name with an output column are overwritten. Rows are shuffled only if the
    sampling plan is too large to broadcast.
    """
    rows = pack_columns(
        docs,
        origin=_null_safe_join_key(source),
        size=greatest(col(size).cast("long"), lit(0)),
        draw=xxhash64(lit(seed), doc_id),
    )
    draw_counts = _count_draws(rows)
    length_counts = freeze(
        draw_counts.groupBy(*_CLASS).agg(F.sum("n_rows").alias("n_docs"))
    )
    targets = _compute_source_targets(
        length_counts, weights, budget_fraction, max_epochs
    )
    quotas = freeze(_compute_quotas(length_counts.join(targets, "origin"), seed))
    return unpack_columns(
        _sample_by_quota(rows, draw_counts, quotas),
        source_size=col("source_size"),
        target=col("target"),
        copies=(col("epochs") + col("chosen").cast("int")).cast("int"),
    )


def repeat_rows(mixed_docs: DataFrame) -> DataFrame:
    """Explode each row of a `mix_sources` result into `copies` rows, numbered by `epoch`."""
    epochs = explode(sequence(lit(0), col("copies") - 1))
    return mixed_docs.filter(col("copies") > 0).withColumn("epoch", epochs)


def fit_budget(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Return how many documents of each positive size to select for a total closest to `budget`.

    Proportional allocation fills most of the budget, and a knapsack solver fills the rest. While a
    closer total may exist, the search is retried with twice as many tokens left to the solver.
    """

    def fill_remainder(allocated: np.ndarray) -> np.ndarray:
        return allocated + _solve_knapsack(
            sizes, counts - allocated, budget - int(sizes @ allocated), rng
        )

    knapsack_tokens = KNAPSACK_TOKENS
    selected = fill_remainder(
        _allocate_proportionally(sizes, counts, budget - knapsack_tokens, rng)
    )
    # Every total is a multiple of the GCD, so one within half the GCD of the budget is optimal.
    size_gcd = max(int(np.gcd.reduce(sizes)), 1)
    # An optimal selection is reachable by swaps whose running token delta never exceeds the longest
    # document. Swaps between two equal deltas are redundant, which bounds the number of removals.
    removable = np.minimum(selected, 2 * int(sizes.max(initial=0)) // size_gcd)
    fixed = selected - removable
    remaining_budget = budget - int(sizes @ fixed)
    is_optimal = budget <= knapsack_tokens
    while not is_optimal and 2 * abs(int(sizes @ selected) - budget) > size_gcd:
        knapsack_tokens *= 2
        selected = fill_remainder(
            fixed
            + _allocate_proportionally(
                sizes, removable, remaining_budget - knapsack_tokens, rng
            )
        )
        is_optimal = remaining_budget <= knapsack_tokens
    return selected


def _allocate_proportionally(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Select roughly the same fraction of documents of each size, up to `budget` tokens in total."""
    selected = np.zeros_like(counts)
    budget = max(budget, 0)
    fraction = budget / max(int(sizes @ counts), 1)
    deficit = 0.0
    # Carry rounding errors from long documents to short ones, which can correct them most precisely.
    for size_idx in np.argsort(-sizes):
        size = int(sizes[size_idx])
        count = int(counts[size_idx])
        deficit += fraction * size * count
        n_selected = min(
            max(math.floor(deficit / size + rng.random()), 0), count, budget // size
        )
        selected[size_idx], deficit, budget = (
            n_selected,
            deficit - n_selected * size,
            budget - n_selected * size,
        )
    return selected


def _solve_knapsack(
    sizes: np.ndarray, counts: np.ndarray, budget: int, rng: np.random.Generator
) -> np.ndarray:
    """Solve bounded subset sum by splitting each count into bundles of 1, 2, 4, ... documents.

    Bundles are processed in random order so the first exact fit is not biased towards any length.
    """
    max_total = budget + min(budget, int(sizes.max(initial=0)))
    bundles = []
    for size_idx, remaining in enumerate(
        np.minimum(counts, max_total // sizes).tolist()
    ):
        bundle_size = 1
        while remaining:
            bundles.append((size_idx, min(bundle_size, remaining)))
            remaining = max(remaining - bundle_size, 0)
            bundle_size = 2 * bundle_size
    reachable = np.zeros(max_total + 1, bool)
    reachable[0] = True
    backpointers = np.zeros(max_total + 1, np.int32)
    for bundle_idx in rng.permutation(len(bundles)):
        if reachable[budget]:
            break
        size_idx, count = bundles[bundle_idx]
        weight = count * int(sizes[size_idx])
        new_sums = np.flatnonzero(reachable[:-weight] > reachable[weight:]) + weight
        reachable[new_sums], backpointers[new_sums] = True, bundle_idx

    sums = np.flatnonzero(reachable)
    total = sums[np.abs(sums - budget).argmin()]
    selected = np.zeros_like(counts)
    while total:
        size_idx, count = bundles[backpointers[total]]
        selected[size_idx] += count
        total -= count * sizes[size_idx]
    return selected


def _null_safe_join_key(source: str) -> Column:
    """Wrap the source column in a struct so that nulls match in joins."""
    return struct(col(source).alias("name"))


def _count_draws(rows: DataFrame) -> DataFrame:
    return freeze(rows.groupBy(*_CLASS, "draw").agg(F.count("*").alias("n_rows")))


def _compute_source_targets(
    length_counts: DataFrame,
    weights: DataFrame,
    budget_fraction: float,
    max_epochs: int,
) -> DataFrame:
    """Compute each source's size and token target by water-filling over one row per source.

    Sources reach their caps in order of cap-to-weight ratio. For each source, capping all earlier
    ones gives a candidate water level (tokens per unit of weight) for the rest. The final level is
    the maximum of these candidates.
    """
    weights = weights.filter((col("weight") > 0) & ~isnan("weight"))
    weights = weights.groupBy(_null_safe_join_key("source").alias("origin")).agg(
        F.max("weight").alias("w")
    )
    source_sizes = length_counts.groupBy("origin").agg(
        F.sum(col("size") * col("n_docs")).alias("tokens")
    )
    cap = col("tokens") * float(max_epochs)
    weight = col("w")
    running_window = Window.orderBy((cap / weight).asc_nulls_last(), "origin")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_tokens = F.sum(cap).over(running_window) - cap
    uncapped_weight = F.sum(weight).over(
        Window.orderBy((cap / weight).desc(), desc("origin"))
    )
    level = (
        budget_fraction * F.sum("tokens").over(full_window) - capped_tokens
    ) / uncapped_weight
    levels = source_sizes.join(weights, "origin", "left").withColumn("level", level)
    uncapped_target = coalesce(weight * F.max("level").over(full_window), lit(0.0))
    return levels.select(
        "origin",
        col("tokens").alias("source_size"),
        least(cap, uncapped_target).alias("target"),
    )


def _compute_quotas(length_counts: DataFrame, seed: int) -> DataFrame:
    """Add `epochs` (full passes per source) and `quota` (extra documents to sample per length).

    Each source's distinct lengths go to one task; n tokens yield at most sqrt(2n) + 1 of them.
    """

    def compute_source_quotas(table: pa.Table) -> pa.Table:
        table = table.sort_by("size")
        source_row = table.slice(0, 1).to_pylist()[0]
        sizes = table["size"].to_numpy()
        counts = table["n_docs"].to_numpy()
        epochs, remainder = divmod(
            round(source_row["target"]), max(source_row["source_size"], 1)
        )
        rng = np.random.default_rng(
            zlib.crc32(repr((seed, source_row["origin"])).encode())
        )
        quota = np.zeros_like(counts)
        quota[sizes > 0] = fit_budget(
            sizes[sizes > 0], counts[sizes > 0], remainder, rng
        )
        table = table.append_column("epochs", [np.full(len(table), epochs)])
        return table.append_column("quota", [quota])

    placeholder_columns = {name: lit(0).cast("long") for name in ("epochs", "quota")}
    schema = length_counts.withColumns(placeholder_columns).schema.toNullable()
    return length_counts.groupBy("origin").applyInArrow(compute_source_quotas, schema)


def _sample_by_quota(
    rows: DataFrame, draw_counts: DataFrame, quotas: DataFrame
) -> DataFrame:
    """Flag the `quota` rows with the lowest `draw` in each (source, length) stratum as `chosen`.

    Rows with the same ID hash to the same `draw`. If a quota covers only some of the rows tied at
    the cutoff, those rows are resampled with a new hash to break the tie.
    """
    plan = freeze(quotas.join(_compute_cutoffs(draw_counts, quotas), _CLASS, "left"))
    joined = skew_safe_lookup(rows, plan, _CLASS, demand=col("n_docs"), spread="draw")
    needs_tiebreak = coalesce(col("places") < col("twins"), lit(False))
    is_tied = needs_tiebreak & (col("draw") == col("cutoff"))
    is_chosen = coalesce(col("draw") <= col("cutoff"), lit(False)).alias("chosen")
    resolved_rows = joined.filter(~is_tied).select(
        "row", "source_size", "target", "epochs", is_chosen
    )
    if plan.filter(needs_tiebreak).isEmpty():
        return resolved_rows

    tiebreaker = xxhash64(monotonically_increasing_id()).alias("draw")
    tied_rows = freeze(joined.filter(is_tied).select("row", *_CLASS, tiebreaker))
    tie_quotas = plan.filter(needs_tiebreak).withColumns(
        {"n_docs": plan.twins, "quota": plan.places}
    )
    return resolved_rows.unionByName(
        _sample_by_quota(
            tied_rows, _count_draws(tied_rows), tie_quotas.select(quotas.columns)
        )
    )


def _compute_cutoffs(draw_counts: DataFrame, quotas: DataFrame) -> DataFrame:
    """Return each stratum's `cutoff`, the highest `draw` within its quota.

    `twins` is the number of rows tied at the cutoff, and `places` is how many of them to select.

    A single stratum may hold a third of all rows. To avoid skew, each is split into buckets by
    `draw` range, and only the bucket containing the cutoff is ranked.
    """
    n_buckets = ceil(col("n_docs") / ROWS_PER_LOT)
    positive_quotas = quotas.filter(col("quota") > 0).select(*_CLASS, "n_docs", "quota")
    bucketed = skew_safe_lookup(
        draw_counts, positive_quotas, _CLASS, demand=col("n_docs"), spread="draw"
    )
    bucketed = bucketed.withColumn(
        "lot", floor((col("draw") / 2.0**64 + 0.5) * n_buckets)
    )
    bucket_sizes = bucketed.groupBy(*_CLASS, "lot", "quota").agg(
        F.sum("n_rows").alias("n_rows")
    )
    cutoff_buckets = _find_quota_boundary(bucket_sizes, _CLASS, "lot").drop("n_rows")
    candidates = bucketed.drop("quota").join(cutoff_buckets, [*_CLASS, "lot"])
    cutoffs = _find_quota_boundary(candidates, [*_CLASS, "lot"], "draw")
    aliases = {"draw": "cutoff", "n_rows": "twins", "quota": "places"}
    return cutoffs.select(
        *_CLASS, *(col(old).alias(new) for old, new in aliases.items())
    )


def _find_quota_boundary(
    row_counts: DataFrame, group: list[str], order: str
) -> DataFrame:
    """Return each group's row where cumulative `n_rows` reaches `quota`, with the remaining quota."""
    n_preceding = F.sum("n_rows").over(Window.partitionBy(*group).orderBy(order)) - col(
        "n_rows"
    )
    remaining_quotas = row_counts.withColumn("quota", col("quota") - n_preceding)
    return remaining_quotas.filter(col("quota").between(1, col("n_rows")))

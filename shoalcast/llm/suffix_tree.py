"""A probabilistic suffix tree (Ron, Singer and Tishby, 1996), grown on distributed tables.

A token's state is the longest retained suffix of the tokens before it. Every suffix of a retained
context is retained too, so each level only has to correct the one before. The log probability of a
text, less that at the root, is thus a plain sum of one gain for each run of tokens in it.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, log, log10, substring_index

from shoalcast.llm.runs import SEPARATOR
from shoalcast.sources.scratch import freeze


def build_suffix_tree(
    levels: Sequence[DataFrame], root_total: int, discount: float, penalty: float
) -> DataFrame:
    """Smooth every candidate context's distribution, and test it against that of its suffix.

    `levels` has the `run` and `count` of the frequent runs of 1, 2, ... tokens. Without context, a
    token's probability is its count plus 1, over `root_total`.

    A frequent next token gets its count less `discount`, over the context's count. The other
    tokens share the rest in the proportions of the suffix, so each distribution sums to 1. A
    context is retained if its count times its Kullback-Leibler divergence from the suffix exceeds
    `penalty` for each probability that it adds, or if a longer retained context ends with it.

    The result has the single tokens and all runs that bear on a score: their `run`, `count`, log10
    `gain`, and a `depth` of 1 for a retained context and 0 otherwise. A context's gain is its
    factor on the suffix's probabilities. That of a run which extends it puts the last token's own
    probability in place of the scaled one. A run in both roles has the sum.
    """
    smoothed = [levels[0].withColumn("own", (col("count") + 1) / root_total)]
    for depth, level in enumerate(levels[1:], 1):
        smoothed.append(
            freeze(_smooth_probabilities(level, smoothed[-1], depth, discount))
        )

    terms = [_select_score_terms(levels[0], "run", "count", lit(0.0), 0)]
    retained = None
    for depth in range(len(levels) - 1, 0, -1):
        runs = smoothed[depth].withColumn(
            "context", substring_index("run", SEPARATOR, depth)
        )
        contexts = _test_context_divergence(runs, discount, penalty)
        keep = col("diverges")
        if retained is not None:
            suffix = substring_index("context", SEPARATOR, -depth).alias("context")
            needed = retained.select(suffix, lit(True).alias("needed")).distinct()
            contexts = contexts.join(needed, "context", "left")
            keep = keep | col("needed")
        retained = freeze(
            contexts.filter(keep).select("context", "context_count", "log_backoff")
        )
        correction = log10(col("own") / col("inherited")) - col("log_backoff")
        terms.append(
            _select_score_terms(
                retained, "context", "context_count", col("log_backoff"), 1
            )
        )
        terms.append(
            _select_score_terms(
                runs.join(retained, "context"), "run", "count", correction, 0
            )
        )

    by_run = reduce(DataFrame.unionByName, terms).groupBy("run", "count")
    return by_run.agg(F.sum("gain").alias("gain"), F.max("depth").alias("depth"))


def _smooth_probabilities(
    level: DataFrame, shorter: DataFrame, depth: int, discount: float
) -> DataFrame:
    """The probability of each run's last token: its `own`, and that `inherited` from the suffix."""
    contexts = shorter.selectExpr("run AS context", "count AS context_count")
    suffixes = shorter.selectExpr("run AS suffix", "own AS inherited")
    own = (col("count") - discount) / col("context_count")
    return (
        level.withColumn("context", substring_index("run", SEPARATOR, depth))
        .join(contexts, "context")
        .withColumn("suffix", substring_index("run", SEPARATOR, -depth))
        .join(suffixes, "suffix")
        .select("run", "count", "context_count", own.alias("own"), "inherited")
    )


def _test_context_divergence(
    runs: DataFrame, discount: float, penalty: float
) -> DataFrame:
    """Each context's `log_backoff`, and whether it `diverges` enough from its suffix."""

    def total(term: Column) -> Column:
        # Sums of decimals do not depend on the order of their terms.
        return F.sum(term.cast("decimal(28, 24)")).cast("double")

    own = col("own")
    inherited = col("inherited")
    count = col("context_count")
    rest = (count - F.sum("count") + discount * F.count("*")) / count
    log_backoff = log(rest / (1 - total(inherited)))
    divergence = total(own * log(own / inherited)) + rest * log_backoff
    return runs.groupBy("context", "context_count").agg(
        (log_backoff / math.log(10)).alias("log_backoff"),
        (count * divergence > penalty * F.count("*")).alias("diverges"),
    )


def _select_score_terms(
    rows: DataFrame, run: str, count: str, gain: Column, depth: int
) -> DataFrame:
    terms = rows.select(run, count, gain, lit(depth).cast("byte"))
    return terms.toDF("run", "count", "gain", "depth")

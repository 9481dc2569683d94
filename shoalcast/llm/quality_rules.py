"""Quality rules, applied as a cascade that short-circuits on a document's first rejection.

Each rule's cost and rejections are profiled on a sample, and the rules then run in descending order
of rejections per second. The order affects the run time and which rule is reported, but never
whether a document is kept.
"""

from __future__ import annotations

import logging
import time
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count

from shoalcast.llm.frames import make_text_udf, to_struct_array, with_struct_fields
from shoalcast.llm.measures import TextMetrics

log = logging.getLogger(__name__)

SAMPLE_ROWS = 2_000


@dataclass(frozen=True)
class Rule:
    """A named predicate that returns a rejection mask for a batch of texts."""

    name: str
    rejects: Callable[[TextMetrics], np.ndarray]


TOO_SHORT = Rule("too_short", lambda m: m.n_words < 50)
REPEATED_PHRASES = Rule(
    "repeated_phrases", lambda m: 100 * m.n_repeat_words > 50 * m.n_words
)

RULES = (
    TOO_SHORT,
    REPEATED_PHRASES,
    Rule("repeated_lines", lambda m: 100 * m.n_dup_lines > 50 * m.n_lines),
    Rule("many_symbols", lambda m: 100 * m.n_symbols > 25 * m.n_words),
    Rule("upper_case", lambda m: 100 * m.n_upper_words > 50 * m.n_words),
    Rule("few_letters", lambda m: 100 * m.n_lettered_words < 70 * m.n_words),
    Rule("short_words", lambda m: m.word_chars < 2 * m.n_words),
    Rule("long_words", lambda m: m.word_chars > 15 * m.n_words),
)


@dataclass(frozen=True)
class RuleProfile:
    """Rule outcomes and timings measured on a sample.

    `outcomes` has one row per observed combination of rejections and one column per rule.
    `documents` holds the document count per combination, and `seconds` the CPU time per rule.
    """

    rules: Sequence[Rule]
    outcomes: np.ndarray
    documents: np.ndarray
    seconds: np.ndarray

    def cascade(self) -> list[Rule]:
        """Order the rules greedily by marginal rejections per second.

        Documents rejected by earlier rules are excluded, so a rule made redundant by a cheaper one
        moves to the end. Rules with no additional rejections are ordered by ascending cost.
        """
        seconds = np.maximum(self.seconds, 1e-9)
        pending = set(range(len(self.rules)))
        remaining_counts = self.documents
        ordered_rules = []
        while pending:
            rate = remaining_counts @ self.outcomes / seconds
            best = min(pending, key=lambda index: (-rate[index], seconds[index], index))
            pending.remove(best)
            remaining_counts = remaining_counts * ~self.outcomes[:, best]
            ordered_rules.append(self.rules[best])
        return ordered_rules


def profile_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    sample_rows: int = SAMPLE_ROWS,
    seed: int = 0,
) -> RuleProfile:
    """Profile every rule on about `sample_rows` documents sampled from the whole table.

    Word splitting is shared by all rules, so it is excluded from their timings.
    """

    def profile_batch(texts: pa.Array) -> pa.Array:
        words = TextMetrics(texts).words
        rejected, seconds = [], []
        for rule in rules:
            metrics = TextMetrics(texts)
            metrics.words = words
            start_time = time.thread_time()
            rejected.append(rule.rejects(metrics))
            seconds.append((time.thread_time() - start_time) / len(texts))
        return to_struct_array(
            rejected=pa.array(np.transpose(rejected).tolist(), pa.list_(pa.bool_())),
            seconds=pa.array([seconds] * len(texts), pa.list_(pa.float64())),
        )

    sample = docs.select(text).sample(
        min(1.0, sample_rows / max(docs.count(), 1)), seed
    )
    profile_udf = make_text_udf(
        profile_batch, "rejected array<boolean>, seconds array<double>"
    )
    total_seconds = array(
        *(F.sum(col("seconds")[index]) for index in range(len(rules)))
    )
    results = (
        with_struct_fields(sample, profile_udf(text))
        .groupBy("rejected")
        .agg(count("*").alias("documents"), total_seconds.alias("seconds"))
        .collect()
    )
    shape = len(results), len(rules)
    return RuleProfile(
        rules,
        outcomes=np.array([row.rejected for row in results], bool).reshape(shape),
        documents=np.array([row.documents for row in results], np.int64),
        seconds=np.reshape([row.seconds for row in results], shape).sum(axis=0),
    )


def apply_cascade(
    docs: DataFrame,
    cascade: Sequence[Rule],
    text: str = "text",
    report: Sequence[str] = (),
) -> DataFrame:
    """Apply rules in order, evaluating each only on documents that passed all earlier rules."""
    rule_names = pa.array([*(rule.name for rule in cascade), None], pa.string())

    def evaluate_batch(texts: pa.Array) -> pa.Array:
        metrics = TextMetrics(texts)
        reported_metrics = {name: getattr(metrics, name) for name in report}
        first_failure = np.full(len(texts), len(cascade))
        remaining = np.arange(len(texts))
        for rule_index, rule in enumerate(cascade):
            if not len(remaining):
                break
            rejected = rule.rejects(metrics)
            first_failure[remaining[rejected]] = rule_index
            remaining, metrics = remaining[~rejected], metrics.only(~rejected)
        passed = first_failure == len(cascade)
        return to_struct_array(
            **reported_metrics, kept=passed, rejected_by=rule_names.take(first_failure)
        )

    fields = [
        *(f"{name} long" for name in report),
        "kept boolean",
        "rejected_by string",
    ]
    return with_struct_fields(
        docs, make_text_udf(evaluate_batch, ", ".join(fields))(text)
    )


def judge_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    report: Sequence[str] = (),
    sample_rows: int = SAMPLE_ROWS,
) -> DataFrame:
    """Add `kept`, `rejected_by` and the `TextMetrics` named in `report` without a shuffle.

    A document is kept if no rule rejects it. `rejected_by` names the first failing rule. Rule order
    depends on timings, so this can vary between runs for a document that fails several rules. Rules
    apply to the full text, with null treated as empty. Rows are evaluated independently, so
    duplicate rows get the same result. Empty input gives empty output. Existing columns with the
    same names as the output columns are overwritten.
    """
    cascade = profile_rules(docs, rules, text, sample_rows).cascade() if rules else []
    log.info("rule order: %s", ", ".join(rule.name for rule in cascade))
    return apply_cascade(docs, cascade, text, report)

"""Score texts with a word-level probabilistic suffix tree.

The root is a unigram model of all training words with add-one smoothing. Longer contexts are built
level by level from exact counts over all training texts. An n-gram becomes a candidate once it
reaches a fixed minimum count, regardless of corpus size. Every level remains a distributed table
that is joined to the texts. The most frequent (hot) n-grams are also broadcast, purely so that they
can skip that join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    log10,
    monotonically_increasing_id,
    zeroifnull,
)

from shoalcast.llm.frames import (
    limit_arrow_batch_size,
    pack_columns,
    release_memory,
    short_lived_shuffles,
    to_struct_array,
    iter_text_slices,
    unpack_columns,
)
from shoalcast.llm.run_lookup import QUESTIONS, bucket_count, questions, sum_over_ngrams
from shoalcast.llm.runs import (
    SEPARATOR,
    NgramBloomFilter,
    Tokens,
    count_ngrams,
    count_tokens,
    lots,
    ngram_hash,
)
from shoalcast.llm.suffix_tree import build_suffix_tree
from shoalcast.llm.words import counts_to_offsets
from shoalcast.sources.scratch import materialize_with_cleanup, freeze

# Maximum number of n-grams to broadcast. This limit does not affect the scores.
MAX_HOT_RUNS = 2_000_000

_HOT_SUMS = "struct<n_tokens long, n_hot long, hot_score double, hot_gain double, hot_depth long>"


@dataclass(frozen=True)
class SuffixTreeModel:
    """A fitted model: vocabulary (`word`, `count`), n-grams (`runs`) and broadcast hot n-grams."""

    vocabulary: DataFrame
    n_tokens: int
    n_distinct: int
    runs: DataFrame
    hot: Broadcast

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Replace the text column with language model scores.

        `n_tokens` counts the words plus the end token, and `n_known` counts those seen in training.
        `score` is the log10 probability of the whole text, with each token conditioned on its
        longest retained context; `mean_depth` is the mean length of those contexts. `base_score` is
        the unigram score: the sum of log10((count + 1) / (training tokens + vocabulary size + 1)).

        Null text is treated as empty and contains only the end token. Rows are scored
        independently, so duplicates get the same scores. Empty input produces empty output. Input
        columns that share a name with an output column are overwritten. Hot n-grams are scored
        map-side, so only the remaining (cold) n-grams are shuffled.
        """
        log_total = math.log10(self.n_tokens + self.n_distinct + 1)
        n_buckets = bucket_count(self.runs)
        packed = pack_columns(
            docs, partial=_score_hot_ngrams(self.hot, text, n_buckets)
        )
        if len(docs.columns) > 1:
            packed = packed.withColumn("row", col("row").dropFields(text))
        row_id = monotonically_increasing_id().alias("number")
        hot_scores = freeze(
            packed.select("row", "partial.sums.*", "partial.questions", row_id)
        )

        is_unigram = (~col("run").contains(SEPARATOR)).cast("byte")
        terms = {
            "n_cold": is_unigram,
            "cold_score": is_unigram * log10(col("count") + 1),
            "cold_gain": col("gain"),
            "cold_depth": col("depth"),
        }
        cold_scores = sum_over_ngrams(
            hot_scores, self.runs.withColumns(terms), list(terms), n_buckets
        )
        base_score = col("hot_score") + col("cold_score") - col("n_tokens") * log_total
        return unpack_columns(
            hot_scores.join(cold_scores, "number"),
            n_tokens=col("n_tokens"),
            n_known=col("n_hot") + col("n_cold").cast("long"),
            base_score=base_score,
            score=base_score + col("hot_gain") + col("cold_gain"),
            mean_depth=(col("hot_depth") + col("cold_depth")) / col("n_tokens"),
        ).drop(text)


def fit_suffix_tree(
    docs: DataFrame,
    text: str = "text",
    max_depth: int = 3,
    min_count: int = 5,
    discount: float = 0.75,
    penalty: float | None = None,
) -> SuffixTreeModel:
    """Fit a model on every text in full, lowercasing ASCII letters and appending an end token.

    An n-gram of up to `max_depth` + 1 tokens is frequent if it occurs at least `min_count` times.
    See `build_suffix_tree` for `discount` and `penalty`; the latter defaults to half the log of the
    token count, as in the Bayesian information criterion.

    Null text is treated as empty, and rows are not deduplicated. If the input is empty, every token
    is out of vocabulary and has probability 1.
    """
    if not (0 < discount < 1 and min_count >= 1):
        raise ValueError(
            "the discount must be in (0, 1) and the minimum count must be positive"
        )
    spark = docs.sparkSession
    limit_arrow_batch_size(spark)
    texts = docs.select(col(text).alias("text"))
    with short_lived_shuffles(spark):
        vocabulary = freeze(count_tokens(texts))
    n_tokens, n_distinct = vocabulary.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    unigrams = vocabulary.withColumnRenamed("word", "run")
    is_frequent = col("count") >= min_count
    penalty = math.log(max(n_tokens, 1)) / 2 if penalty is None else penalty

    def build_tree() -> DataFrame:
        levels = [unigrams.filter(is_frequent)]
        while len(levels) <= max_depth and not levels[-1].isEmpty():
            prev_level_filter = spark.sparkContext.broadcast(
                NgramBloomFilter.of(levels[-1])
            )
            levels.append(
                freeze(
                    count_ngrams(
                        texts, len(levels) + 1, prev_level_filter, min_count, n_tokens
                    )
                )
            )
            prev_level_filter.destroy()
        return build_suffix_tree(levels, n_tokens + n_distinct + 1, discount, penalty)

    rare_unigrams = unigrams.filter(~is_frequent).selectExpr(
        "*", "0D AS gain", "0Y AS depth"
    )
    with short_lived_shuffles(spark):
        ngrams = materialize_with_cleanup(spark, build_tree).unionByName(rare_unigrams)
        hot_ngrams = spark.sparkContext.broadcast(_HotNgrams.of(ngrams, max_depth + 1))
    return SuffixTreeModel(vocabulary, n_tokens, n_distinct, ngrams, hot_ngrams)


@dataclass(frozen=True)
class _HotNgrams:
    """The most frequent n-grams sorted by hash, and a Bloom filter of all multi-token n-grams."""

    table: pa.RecordBatch
    listed: NgramBloomFilter
    max_length: int

    @classmethod
    def of(cls, runs: DataFrame, max_length: int) -> _HotNgrams:
        bloom_filter = NgramBloomFilter.of(runs.filter(col("run").contains(SEPARATOR)))
        # The window runs in one task, but n occurrences yield at most sqrt(2n) distinct counts.
        histogram = runs.groupBy("count").agg(count("*").alias("n_runs"))
        ranked = histogram.withColumn(
            "rank", F.sum("n_runs").over(Window.orderBy(desc("count")))
        )
        (max_cold_count,) = (
            ranked.filter(col("rank") > MAX_HOT_RUNS).agg(F.max("count")).first()
        )
        hot_ngrams = runs.filter(col("count") > (max_cold_count or 0)).withColumn(
            "hash", ngram_hash("run")
        )
        table = hot_ngrams.toArrow().sort_by("hash")
        release_memory()
        columns = [column.combine_chunks() for column in table.columns]
        return cls(
            pa.record_batch(columns, names=table.column_names), bloom_filter, max_length
        )

    def find(self, runs: pa.Array, hashes: np.ndarray) -> np.ndarray:
        """Return each n-gram's row index in the table, or -1 if it is not found."""
        table_hashes = self.table["hash"].to_numpy()
        hashes = hashes.view(np.int64)
        query_idx = np.argsort(hashes)
        table_idx = np.searchsorted(table_hashes, hashes[query_idx])
        query_idx = query_idx[table_idx < len(table_hashes)]
        table_idx = table_idx[table_idx < len(table_hashes)]
        is_match = pc.equal(
            runs.take(query_idx), self.table["run"].take(table_idx)
        ).to_numpy(False)
        row_idx = np.full(len(runs), -1)
        row_idx[query_idx[is_match]] = table_idx[is_match]
        return row_idx

    def score(self, batch: pa.Array, n_buckets: int) -> pa.Array:
        """Return each text's hot n-gram sums and lookup requests for its candidate cold n-grams."""
        sums, ngrams, hashes, refs, n_refs = zip(
            *map(self._score_slice, iter_text_slices(batch))
        )
        refs = [
            slice_refs + offset
            for slice_refs, offset in zip(
                refs, counts_to_offsets(list(map(len, ngrams)))
            )
        ]
        lookup_args = pa.concat_arrays(ngrams), *map(
            np.concatenate, (hashes, refs, n_refs)
        )
        return to_struct_array(
            sums=pa.concat_arrays(sums), questions=questions(*lookup_args, n_buckets)
        )

    def _score_slice(self, texts: pa.Array) -> tuple[pa.Array | np.ndarray, ...]:
        tokens, n_texts = Tokens.of(texts), len(texts)
        counts, gains, depths = (
            self.table[name].to_numpy() for name in ("count", "gain", "depth")
        )
        hot_gain = np.zeros(n_texts)
        hot_depth = np.zeros(n_texts)
        cold_text_idx = []
        cold_refs = []
        cold_ngrams = []
        cold_hashes = []
        for length in range(1, self.max_length + 1):
            text_idx, starts = tokens.words.windows(length)
            if length > 1:
                is_candidate = self.listed.passes(tokens.hashes(starts, length))
                text_idx = text_idx[is_candidate]
                starts = starts[is_candidate]
            starts, ngram_ids = tokens.distinct(starts, length)
            ngrams = tokens.spell(starts, length)
            hashes = tokens.hashes(starts, length)
            match_idx = self.find(ngrams, hashes)
            row_idx = match_idx[ngram_ids]
            is_cold = match_idx < 0
            cold_offsets = counts_to_offsets(is_cold) + sum(map(len, cold_ngrams))
            cold_text_idx.append(text_idx[row_idx < 0])
            cold_refs.append(cold_offsets[ngram_ids[row_idx < 0]])
            cold_ngrams.append(ngrams.filter(is_cold))
            cold_hashes.append(hashes[is_cold])
            text_idx = text_idx[row_idx >= 0]
            row_idx = row_idx[row_idx >= 0]
            hot_gain += np.bincount(text_idx, gains[row_idx], n_texts)
            hot_depth += np.bincount(text_idx, depths[row_idx], n_texts)
            if length == 1:
                n_hot = np.bincount(text_idx, minlength=n_texts)
                hot_score = np.bincount(
                    text_idx, np.log10(counts[row_idx] + 1), n_texts
                )

        sums = to_struct_array(
            n_tokens=tokens.words.counts,
            n_hot=n_hot,
            hot_score=hot_score.astype(np.float64),
            hot_gain=hot_gain,
            hot_depth=hot_depth.astype(np.int64),
        )
        text_idx, refs, hashes = map(
            np.concatenate, (cold_text_idx, cold_refs, cold_hashes)
        )
        refs = refs[np.argsort(text_idx, kind="stable")]
        n_refs = np.bincount(text_idx, minlength=n_texts)
        return sums, pa.concat_arrays(cold_ngrams), hashes, refs, n_refs


def _score_hot_ngrams(hot_ngrams: Broadcast, text: str, n_buckets: int) -> Column:
    def score_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in lots(batches):
            yield hot_ngrams.value.score(batch, n_buckets)

    return arrow_udf(score_texts, f"sums {_HOT_SUMS}, questions {QUESTIONS}")(text)

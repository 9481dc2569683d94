"""Predefined corpus queries, each taking a SparkSession and a directory of input tables."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, lit, sha2, size

from shoalcast.llm import top_k
from shoalcast.llm.bpe import BpeCodec
from shoalcast.llm.chat import format_chats
from shoalcast.llm.frames import with_struct_fields
from shoalcast.llm.language_model import fit_suffix_tree
from shoalcast.llm.mixing import assign_cyclic_weights, mix_sources
from shoalcast.llm.near_duplicates import SketchConfig, find_near_duplicates
from shoalcast.llm.quality_classifier import (
    QualityClassifier,
    fit_classifier,
    text_statistics,
)
from shoalcast.llm.quality_rules import REPEATED_PHRASES, TOO_SHORT, judge_quality
from shoalcast.llm.sharding import write_shards
from shoalcast.llm.url_filter import ALLOW, BLOCK, classify_urls
from shoalcast.llm.words import word_count
from shoalcast.sources.scratch import (
    freeze,
    leaves_only_its_result,
    new_checkpoint_path,
)
from shoalcast.sources.tables import Tables

SITE_RULES = {
    "net/": BLOCK,
    "example.net/en/": ALLOW,
    "example.com/de/": BLOCK,
    "org/fr/": ALLOW,
}
SOURCE_WEIGHTS = (5, 2, 1)
TOKENIZER_FILE = "word_bpe_49k.json"


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using `SITE_RULES`, falling back to keyword matching."""
    pages = Tables(spark, data_dir).read("pages").select("page_id", "url")
    return classify_urls(pages, SITE_RULES).drop("url")


@leaves_only_its_result
def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the total word budget by `SOURCE_WEIGHTS` and return the words `taken` per document."""
    docs = _read_documents(spark, data_dir, "source")
    doc_sizes = freeze(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = mix_sources(doc_sizes, assign_cyclic_weights(doc_sizes, SOURCE_WEIGHTS))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return mixed.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


@leaves_only_its_result
def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good, holding out 1/4 from training."""
    doc_stats = compute_document_statistics(spark, data_dir)
    scored = train_classifier(doc_stats, data_dir).score(doc_stats, "statistics")
    return scored.select(
        "doc_id", _is_held_out(folds=4).alias("held_out"), "score", "predicted"
    )


@leaves_only_its_result
def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 10 embeddings by inner product for each vector whose id is a multiple of 100."""
    vectors = top_k.quantise(Tables(spark, data_dir).read("embeddings"))
    return top_k.search(
        top_k.build_index(vectors), vectors.filter(col("vec_id") % 100 == 0)
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents using four-word shingles and a Jaccard threshold of 0.8."""
    return find_near_duplicates(
        _read_documents(spark, data_dir), SketchConfig(width=4)
    ).drop("text")


def compute_token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    tokenized = tokenize(_read_documents(spark, data_dir), tokenizer_dir)
    return tokenized.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def format_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each conversation as ChatML after a minimum-cost repair of its roles."""
    return format_chats(Tables(spark, data_dir).read("conversations"))


def write_document_shards(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Write all documents as shards and return each document's shard assignment.

    `target` defaults to a new path in the shared checkpoint directory.
    """
    docs = Tables(spark, data_dir).read("documents")
    sharded = write_shards(docs, target or new_checkpoint_path(spark, "shards"))
    return sharded.select("doc_id", "n_bytes", "shard", "shard_bytes")


@leaves_only_its_result
def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree language model.

    One seventh of the documents are held out from training.
    """
    docs = _read_documents(spark, data_dir).withColumn(
        "held_out", _is_held_out(folds=7)
    )
    model = fit_suffix_tree(docs.filter(~col("held_out")))
    scored = model.score(docs).withColumn(
        "train_tokens", lit(model.n_tokens).cast("long")
    )
    count_cols = "n_tokens", "n_known", "train_tokens"
    return scored.select(
        "doc_id", "held_out", *count_cols, "base_score", "score", "mean_depth"
    )


def evaluate_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the quality rules to each document; `base_failed` flags short or repetitive ones."""
    metric_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    evaluated = judge_quality(_read_documents(spark, data_dir), report=metric_cols)
    base_failed = TOO_SHORT.rejects(evaluated) | REPEATED_PHRASES.rejects(evaluated)
    return evaluated.select(
        "doc_id", *metric_cols, base_failed.alias("base_failed"), "kept"
    )


def compute_document_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a materialized DataFrame of `doc_id` and `statistics`."""
    docs = _read_documents(spark, data_dir)
    return freeze(docs.select("doc_id", text_statistics("text").alias("statistics")))


def train_classifier(doc_stats: DataFrame, data_dir: str) -> QualityClassifier:
    """Fit on all labelled documents outside the held-out quarter, after deduplicating labels."""
    labels = (
        Tables(doc_stats.sparkSession, data_dir)
        .read("labels")
        .filter(~_is_held_out(folds=4))
    )
    labels = labels.select("doc_id", col("quality").alias("label")).distinct()
    return fit_classifier(doc_stats.join(labels, "doc_id"))


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Add `token_ids`, `decoded`, `n_tokens`, `ids_sha256` and `decoded_sha256`.

    `tokenizer_dir` is the local directory containing `TOKENIZER_FILE`. It defaults to the
    TOKENIZER_DIR environment variable.
    """
    path = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    codec = BpeCodec.load(docs.sparkSession, f"file://{path.absolute()}")
    token_ids = col("token_ids")
    return with_struct_fields(docs, codec.round_trip("text")).withColumns(
        {
            "n_tokens": size(token_ids).cast("long"),
            "ids_sha256": sha2(array_join(token_ids.cast("array<string>"), " "), 256),
            "decoded_sha256": sha2("decoded", 256),
        }
    )


def _read_documents(spark: SparkSession, data_dir: str, *more: str) -> DataFrame:
    return Tables(spark, data_dir).read("documents").select("doc_id", "text", *more)


def _is_held_out(folds: int) -> Column:
    """Flag the test fold using the CRC-32 of `doc_id` as a string. Null ids are never held out."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % folds).eqNullSafe(2)

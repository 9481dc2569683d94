"""Five-stage pipeline that turns raw documents into a tokenized training mix.

Every stage is a function (spark, docs, sf_dir), where `sf_dir` is the table directory. All but the
last preserve the input columns. See the operators' docstrings for how null, empty and duplicate
rows are handled; an empty input produces an empty output at every stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shoalcast.llm import queries
from shoalcast.llm.frames import pack_columns, unpack_columns
from shoalcast.llm.mixing import assign_cyclic_weights, mix_sources, repeat_rows
from shoalcast.llm.near_duplicates import drop_near_duplicates
from shoalcast.llm.quality_rules import judge_quality
from shoalcast.llm.words import word_count
from shoalcast.session import step
from shoalcast.sources.scratch import materialize_with_cleanup, scratch_scope
from shoalcast.sources.tables import Tables


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass every quality rule. Null and empty texts are dropped."""
    return unpack_columns(
        judge_quality(pack_columns(docs, text=col("text"))).filter("kept")
    )


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the documents that the classifier predicts to be high quality.

    It is trained on the labelled documents in `sf_dir`, since the quality rules leave too few
    negative examples.
    """
    with scratch_scope(spark):
        classifier = queries.train_classifier(
            queries.compute_document_statistics(spark, sf_dir), sf_dir
        )
    return unpack_columns(
        classifier.score(pack_columns(docs, text=col("text"))).filter("predicted = 1")
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one document per near-duplicate cluster (five-word shingles, similarity threshold 0.8)."""
    return drop_near_duplicates(docs)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times, so each source's share of words follows its weight."""
    sized_docs = pack_columns(
        docs, doc_id=col("doc_id"), source=col("source"), size=word_count("text")
    )
    return unpack_columns(
        repeat_rows(
            mix_sources(sized_docs, assign_cyclic_weights(docs, queries.SOURCE_WEIGHTS))
        )
    )


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, token count, and hashes of the ids and the decoded text."""
    columns = (
        "doc_id",
        "n_tokens",
        "ids_sha256",
        "decoded_sha256",
        "source",
        "token_ids",
    )
    return queries.tokenize(docs).select(*columns)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", remove_near_duplicates),
    ("source_mixing", mix_to_weights),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the pipeline on `documents`, materializing each stage's output as Parquet.

    Outputs are written to the cluster's shared directory, and only the final one is retained.
    """

    def run_stages() -> DataFrame:
        docs = Tables(spark, sf_dir).read("documents")
        *intermediate_stages, (_, final_stage) = STAGES
        for name, stage in intermediate_stages:
            with step(spark, name):
                docs = materialize_with_cleanup(
                    spark, partial(stage, spark, docs, sf_dir)
                )
        return final_stage(spark, docs, sf_dir)

    return materialize_with_cleanup(spark, run_stages)

"""Batched n-gram lookups against a distributed table, without shuffling one row per n-gram.

Each batch of texts sends one compressed request to each bucket of the table and receives one
compressed response. A batch requests the same n-gram at most a few times, so frequent n-grams do
not cause bucket skew.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    inline,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    zeroifnull,
)

from shoalcast.llm.frames import release_memory, short_lived_shuffles, to_struct_array
from shoalcast.llm.runs import ngram_hash
from shoalcast.llm.words import counts_to_offsets
from shoalcast.sources.scratch import materialize_with_cleanup, freeze

# Approximate number of table n-grams that a task holds, and of lookups that it serves.
RUNS_PER_BUCKET = 1 << 18
ASKED_PER_TASK = 1 << 21

QUESTIONS = (
    "struct<place long, positions array<int>, "
    "parcels array<struct<bucket long, size long, parcel binary>>>"
)

_BUCKET_SHIFT = 24


def bucket_count(table: DataFrame) -> int:
    """Return the number of hash buckets to use for a materialized n-gram table."""
    return table.count() // RUNS_PER_BUCKET + 1


def questions(
    runs: pa.Array,
    hashes: np.ndarray,
    ngram_indices: np.ndarray,
    ngram_counts: np.ndarray,
    n_buckets: int,
) -> pa.Array:
    """Build the lookup requests for a batch of texts, as one `QUESTIONS` struct per text.

    `ngram_indices` is a flat array of indices into the n-grams in `runs`, with `ngram_counts`
    entries per text. Each struct holds the text's index in the batch (`place`) and the `positions`
    of its n-grams in the request payloads (`parcels`). The first text carries all the payloads.
    """
    buckets = ((hashes >> _BUCKET_SHIFT) % n_buckets).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(buckets, kind="stable")
    positions = np.empty(len(order), np.int32)
    positions[order] = np.arange(len(order))
    buckets, sizes = np.unique(buckets, return_counts=True)
    payloads = pc.binary_join(
        pa.ListArray.from_arrays(counts_to_offsets(sizes), runs.take(order)), "\n"
    )
    compressed = pa.array(
        [_compress(payload.as_buffer()) for payload in payloads], pa.binary()
    )
    requests = to_struct_array(
        bucket=buckets.astype(np.int64), size=sizes, parcel=compressed
    )
    return to_struct_array(
        place=np.arange(len(ngram_counts)),
        positions=pa.ListArray.from_arrays(
            counts_to_offsets(ngram_counts), positions[ngram_indices]
        ),
        parcels=pa.ListArray.from_arrays(
            [0] + [len(requests)] * len(ngram_counts), requests
        ),
    )


def sum_over_ngrams(
    texts: DataFrame, table: DataFrame, value_cols: Sequence[str], n_buckets: int
) -> DataFrame:
    """Return each text's `number` and the sums of the table's `value_cols` over its n-grams.

    `texts` must be materialized, with a `questions` column and a `number` that is consecutive
    within each batch. An n-gram (`run`) missing from the table contributes 0. Values are summed in
    text order, so the result does not depend on the bucketing.
    """
    batch_id = (col("number") - col("questions.place")).alias("lot")
    requests = texts.select(batch_id, inline("questions.parcels"))
    (n_lookups,) = requests.agg(zeroifnull(F.sum("size"))).first()
    # When lookups far outnumber table rows, salt the requests and replicate each bucket.
    n_replicas = n_lookups // (n_buckets * ASKED_PER_TASK) + 1
    salted_requests = requests.withColumn("copy", pmod(F.hash("lot"), lit(n_replicas)))
    bucket = shiftrightunsigned(ngram_hash("run"), _BUCKET_SHIFT) % n_buckets
    salt = explode(sequence(lit(0), lit(n_replicas - 1)))
    replicated_table = table.select(
        "run", *value_cols, bucket.alias("bucket")
    ).withColumn("copy", salt)

    def look_up_bucket(bucket_requests: pa.Table, entries: pa.Table) -> pa.Table:
        release_memory()
        payloads = (
            pa.array([_decompress(blob)], pa.string())
            for blob in bucket_requests["parcel"]
        )
        ngrams = [pc.split_pattern(payload, "\n").flatten() for payload in payloads]
        indices = pc.index_in(
            pa.chunked_array(ngrams, pa.string()), entries["run"].combine_chunks()
        )
        indices, offsets = indices.fill_null(
            len(entries)
        ).to_numpy(), counts_to_offsets(bucket_requests["size"].to_numpy())
        values = np.stack(
            [np.append(entries[name].to_numpy(), 0.0) for name in value_cols]
        )
        responses = [
            _compress(values.take(indices[a:b], 1).tobytes())
            for a, b in zip(offsets, offsets[1:])
        ]
        return bucket_requests.select(["lot", "bucket"]).append_column(
            "parcel", pa.array(responses, pa.binary())
        )

    def sum_batch(text_positions: pa.Table, responses: pa.Table) -> pa.Table:
        chunks = (
            np.frombuffer(_decompress(blob))
            for blob in responses.sort_by("bucket")["parcel"]
        )
        values = np.hstack(
            [chunk.reshape(len(value_cols), -1) for chunk in (np.empty(0), *chunks)]
        )
        positions = text_positions["positions"].combine_chunks()
        text_indices = positions.value_parent_indices().to_numpy()
        value_indices = positions.flatten().to_numpy()
        sums = [
            np.bincount(
                text_indices, column[value_indices], len(text_positions)
            ).astype(np.float64)
            for column in values
        ]
        return pa.table([text_positions["number"], *sums], ["number", *value_cols])

    def look_up_and_sum() -> DataFrame:
        buckets = salted_requests.groupBy("bucket", "copy").cogroup(
            replicated_table.groupBy("bucket", "copy")
        )
        responses = freeze(
            buckets.applyInArrow(look_up_bucket, "lot long, bucket long, parcel binary")
        )
        text_positions = texts.select("number", batch_id, "questions.positions")
        schema = ", ".join(["number long", *(f"{name} double" for name in value_cols)])
        return (
            text_positions.groupBy("lot")
            .cogroup(responses.groupBy("lot"))
            .applyInArrow(sum_batch, schema)
        )

    with short_lived_shuffles(texts.sparkSession):
        return materialize_with_cleanup(texts.sparkSession, look_up_and_sum)


def _compress(content: bytes | pa.Buffer) -> bytes:
    return len(content).to_bytes(8) + pa.compress(content, "zstd", asbytes=True)


def _decompress(parcel: pa.BinaryScalar) -> bytes:
    content = parcel.as_py()
    return pa.decompress(content[8:], int.from_bytes(content[:8]), "zstd", asbytes=True)

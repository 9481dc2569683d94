"""Tests for sharding by extendible hashing."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import xxhash64

from shoalcast.llm import frames, queries
from shoalcast.llm.sharding import assign_shards, read_rows_by_key, write_shards
from tests.llm.corpus import documents, frame, read_rows


def reference_shard_assignments(
    rows, max_bytes: int, prefix: str = ""
) -> dict[int, str]:
    """Map each document ID to its shard, given (doc_id, hash bits, size) rows."""
    if len(rows) < 2 or sum(size for *_, size in rows) <= max_bytes:
        return {doc_id: f"s{prefix}" for doc_id, *_ in rows}
    buckets = {bit: [row for row in rows if row[1][len(prefix)] == bit] for bit in "01"}
    left, right = (
        reference_shard_assignments(bucket, max_bytes, prefix + bit)
        for bit, bucket in buckets.items()
    )
    return left | right


def test_only_oversized_buckets_split(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        "é" * 4000,
        *("x" * int(rng.paretovariate(1) * 20) for _ in range(800)),
    ]
    sharded = assign_shards(
        documents(spark, texts).withColumn("hash", xxhash64("doc_id")), 5000
    )
    rows = sharded.collect()
    hashed = [
        (r.doc_id, f"{r.hash % 2**64:064b}", len((r.text or "").encode())) for r in rows
    ]
    assert len(rows) == len(texts)
    assert {row.doc_id: row.shard for row in rows} == reference_shard_assignments(
        hashed, 5000
    )


def test_shards_respect_size_limit_with_hot_keys_and_support_lookup(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    rows = [(n, "x" * 100, "old", 1) for n in range(300)]
    rows += [(7, "y" * 100, "old", 1)] * 150 + [(None, "z" * 100, None, None)] * 50
    docs = frame(spark, rows, "doc_id long, text string, shard string, bucket int")
    path = tmp_path / "shards"
    written_rows = write_shards(docs, str(path), max_bytes=2000).collect()

    assert Counter(row[:3] for row in written_rows) == Counter(
        (a, b, d) for a, b, _, d in rows
    )
    sizes = defaultdict(int)
    for row in written_rows:
        sizes[row.shard] += row.n_bytes
    assert sizes == {row.shard: row.shard_bytes for row in written_rows}
    assert max(sizes.values()) <= 2000
    assert len(list(path.glob("shard=*/*.parquet"))) == len(sizes)
    for key, count in {7: 151, 8: 1, None: 50, 999: 0}.items():
        assert read_rows_by_key(spark, str(path), key).count() == count
    with pytest.raises(AnalysisException, match="already exists"):
        write_shards(docs.limit(0), str(path))


def test_empty_input(spark, tmp_path):
    assert write_shards(documents(spark, []), str(tmp_path / "shards")).collect() == []


def test_query_writes_every_document(spark, small_dir):
    written_rows = queries.write_document_shards(spark, small_dir).collect()
    sizes = [
        (d["doc_id"], len(d["text"].encode()))
        for d in read_rows(small_dir, "documents")
    ]
    assert sorted(row[:2] for row in written_rows) == sorted(sizes)

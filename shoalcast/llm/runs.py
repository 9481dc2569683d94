"""N-gram extraction, counting and lookup.

An n-gram is identified by its string form: its tokens joined with `SEPARATOR`. Hashes are used only
for partitioning and prefiltering, so a collision adds work but never changes a result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, expr, shiftrightunsigned

from shoalcast.llm.frames import make_text_udf, release_memory, iter_text_slices
from shoalcast.llm.words import (
    Words,
    first_occurrence_mask,
    factorize_rows,
    counts_to_offsets,
    concat_ranges,
)

# End-of-text token and n-gram delimiter. No word can equal END, and no token contains SEPARATOR.
END = " "
SEPARATOR = "\t"

# Bytes of text a task counts per chunk, and approximate number of tokens per aggregation bucket.
LOT_BYTES = 4 << 20
TOKENS_PER_BUCKET = 1 << 21

# An overfull Bloom filter has more false positives, but still no false negatives.
MAX_FILTER_SLOTS = 1 << 22
_RUNS_PER_SLOT = 4
_BIT_SHIFTS, _SLOT_SHIFT = (0, 6, 12, 18), 24

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Tokens:
    """Lowercased tokens for a batch of texts, with `END` appended to each text."""

    words: Words

    @classmethod
    def of(cls, texts: pa.Array) -> Tokens:
        """Tokenize an array of texts, which must not contain nulls."""
        words = Words.lower_cased(texts)
        vocabulary = pa.concat_arrays(
            [words.vocabulary.cast(pa.string()), pa.array([END])]
        )
        codes = np.insert(words.codes, words.offsets[1:], len(vocabulary) - 1)
        return cls(Words(vocabulary, codes, words.counts + 1))

    @cached_property
    def _hashes(self) -> np.ndarray:
        return _hash_tokens(self.words.vocabulary)[self.words.codes]

    def hashes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Compute `ngram_hash` for the n-grams at `starts` without building their strings."""
        hashes = self._hashes[starts + length - 1]
        for offset in reversed(range(length - 1)):
            hashes = hashes * _MULTIPLIER + self._hashes[starts + offset]
        return hashes

    def distinct(
        self, starts: np.ndarray, length: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Deduplicate the n-grams at `starts`, returning their first starts and inverse indices."""
        ngram_ids = factorize_rows(
            *(self.words.codes[starts + offset] for offset in range(length))
        )
        return starts[first_occurrence_mask(ngram_ids)], ngram_ids

    def spell(self, starts: np.ndarray, length: int) -> pa.Array:
        """Return the n-grams at `starts` as `SEPARATOR`-delimited strings."""
        codes = (self.words.codes[starts + offset] for offset in range(length))
        return pc.binary_join_element_wise(
            *map(self.words.vocabulary.take, codes), SEPARATOR
        )


@dataclass(frozen=True)
class NgramBloomFilter:
    """A size-bounded blocked Bloom filter where each n-gram sets a few bits of one 64-bit slot."""

    slots: np.ndarray

    @classmethod
    def of(cls, ngrams_df: DataFrame) -> NgramBloomFilter:
        """Build a filter from the `run` column of a materialized DataFrame."""
        slots = np.zeros(
            min(ngrams_df.count() // _RUNS_PER_SLOT + 1, MAX_FILTER_SLOTS), np.int64
        )
        mask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in _BIT_SHIFTS
        )
        slot = shiftrightunsigned("hash", _SLOT_SHIFT) % len(slots)
        by_slot = ngrams_df.select(ngram_hash("run").alias("hash")).groupBy(
            slot.alias("slot")
        )
        slot_masks = by_slot.agg(bit_or(expr(mask_sql)).alias("bits")).toArrow()
        slots[slot_masks["slot"].to_numpy()] = slot_masks["bits"].to_numpy()
        return cls(slots.view(np.uint64))

    def passes(self, hashes: np.ndarray) -> np.ndarray:
        """Return a boolean mask of the n-gram hashes that the filter might contain."""
        slots = self.slots[(hashes >> _SLOT_SHIFT) % len(self.slots)]
        might_contain = np.ones(len(hashes), np.uint64)
        for shift in _BIT_SHIFTS:
            might_contain &= slots >> (hashes >> shift & 63)
        return might_contain.astype(bool)


def ngram_hash(run: str) -> Column:
    """Compute a 64-bit polynomial hash of each n-gram in column `run` from its token hashes."""

    def hash_ngrams(runs: pa.Array) -> pa.Array:
        token_lists = pc.split_pattern(runs, SEPARATOR)
        tokens = token_lists.flatten().dictionary_encode()
        offsets = token_lists.offsets.to_numpy()
        powers = concat_ranges(np.zeros(len(runs), np.int64), np.diff(offsets)).astype(
            np.uint64
        )
        terms = (
            _hash_tokens(tokens.dictionary)[tokens.indices.to_numpy()]
            * _MULTIPLIER**powers
        )
        return pa.array(np.add.reduceat(terms, offsets[:-1]).view(np.int64))

    return make_text_udf(hash_ngrams, "long")(run)


def count_tokens(texts_df: DataFrame) -> DataFrame:
    """Return the `word` and `count` of each distinct token in the `text` column."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in lots(batch["text"] for batch in batches):
            words = Tokens.of(chunk).words
            counts = np.bincount(words.codes, minlength=len(words.vocabulary))
            yield pa.record_batch({"word": words.vocabulary, "count": counts}).filter(
                counts > 0
            )

    partial_counts_df = texts_df.mapInArrow(count_partition, "word string, count long")
    return partial_counts_df.groupBy("word").agg(F.sum("count").alias("count"))


def count_ngrams(
    texts_df: DataFrame,
    length: int,
    bloom_filter: Broadcast,
    min_count: int,
    n_tokens: int,
) -> DataFrame:
    """Return `run` and `count` for n-grams of `length` tokens occurring at least `min_count` times.

    `bloom_filter` holds the frequent (n-1)-grams and is used to prune candidates: an n-gram can be
    frequent only if its (n-1)-token prefix and suffix both are. Counts are pre-aggregated per text
    chunk, so each chunk shuffles an n-gram only once, in one compressed payload per hash bucket.
    """
    n_buckets = n_tokens // TOKENS_PER_BUCKET + 1

    def count_chunk(chunk: pa.Array) -> pa.RecordBatch:
        tokens = Tokens.of(chunk)
        _, starts = tokens.words.windows(length - 1)
        in_filter = np.zeros(len(tokens.words.codes), bool)
        in_filter[starts] = bloom_filter.value.passes(tokens.hashes(starts, length - 1))
        _, starts = tokens.words.windows(length)
        starts, ngram_ids = tokens.distinct(
            starts[in_filter[starts] & in_filter[starts + 1]], length
        )

        buckets = (tokens.hashes(starts, length) >> _SLOT_SHIFT) % n_buckets
        # Sort by first token within each bucket, since adjacent shared prefixes compress better.
        order = np.argsort(buckets << 32 | tokens.words.codes[starts].astype(np.uint64))
        ngrams = tokens.spell(starts[order], length)
        counts = np.bincount(ngram_ids)[order]
        buckets, sizes = np.unique(buckets, return_counts=True)
        offsets = counts_to_offsets(sizes)
        payloads = [
            _serialize_ngram_counts(ngrams[a:b], counts[a:b])
            for a, b in zip(offsets, offsets[1:])
        ]
        return pa.record_batch(
            {
                "bucket": buckets.astype(np.int64),
                "parcel": pa.array(payloads, pa.binary()),
            }
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(count_chunk, lots(batch["text"] for batch in batches))

    def merge_counts(bucket: pa.Table) -> pa.Table:
        release_memory()
        readers = (
            pa.ipc.open_stream(payload.as_buffer()) for payload in bucket["parcel"]
        )
        partials = pa.concat_tables(reader.read_all() for reader in readers)
        ngrams = pc.list_flatten(
            pc.split_pattern(partials["runs"], "\n")
        ).combine_chunks()
        ngrams = ngrams.dictionary_encode()
        counts = np.zeros(len(ngrams.dictionary), np.int64)
        np.add.at(
            counts,
            ngrams.indices.to_numpy(),
            pc.list_flatten(partials["counts"]).to_numpy(),
        )
        return pa.table({"run": ngrams.dictionary, "count": counts}).filter(
            counts >= min_count
        )

    payloads_df = texts_df.mapInArrow(count_partition, "bucket long, parcel binary")
    return payloads_df.groupBy("bucket").applyInArrow(
        merge_counts, "run string, count long"
    )


def _hash_tokens(tokens: pa.Array) -> np.ndarray:
    return pd.util.hash_array(
        tokens.cast(pa.binary()).to_numpy(False), categorize=False
    )


def lots(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Rebatch texts, in order, into chunks of about `LOT_BYTES`. Nulls become empty strings."""
    buffer, buffer_bytes = [], 0
    for batch in batches:
        for texts in iter_text_slices(batch):
            buffer.append(texts)
            buffer_bytes += texts.nbytes
            if buffer_bytes >= LOT_BYTES:
                yield pa.concat_arrays(buffer)
                buffer, buffer_bytes = [], 0
    if buffer:
        yield pa.concat_arrays(buffer)


def _serialize_ngram_counts(runs: pa.Array, counts: np.ndarray) -> bytes:
    runs, counts = (
        pa.ListArray.from_arrays([0, len(runs)], values) for values in (runs, counts)
    )
    batch = pa.record_batch({"runs": pc.binary_join(runs, "\n"), "counts": counts})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()

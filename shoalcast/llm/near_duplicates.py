"""Near-duplicate document clustering with SetSketch and locality-sensitive hashing (LSH).

1. Exact duplicates are collapsed into one node, and its word shingles are sketched.
2. Nodes that match on a full band of registers share an LSH bucket. Oversized buckets caused by
   boilerplate are split by their members' rarest shingles (prefix filtering), with no recall loss.
3. Within each bucket, the joint likelihood estimate of Jaccard similarity selects candidate pairs,
   which are merged into connected components. This step shuffles only sketches.
4. Each text is shuffled once to its component, where pairs are verified on the full shingle sets.

Bucket and group sizes are not capped, so false negatives occur only by chance; see
`SketchConfig.miss_probability`.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    size,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)

from shoalcast.llm import set_sketch
from shoalcast.llm.frames import (
    broadcast_if_small,
    skew_safe_lookup,
    make_text_udf,
    pack_columns,
    to_struct_array,
    unpack_columns,
    with_group_minimum,
)
from shoalcast.llm.linking import Comparison, connected_components, link_groups
from shoalcast.llm.words import Words, factorize_rows, counts_to_offsets, concat_ranges
from shoalcast.sources.scratch import materialize_with_cleanup, freeze

BLOCK_BYTES = 2 << 20

# Sketch in batches of this many sets, because short texts draw many random values per shingle.
SETS_PER_PASS = 512


@dataclass(frozen=True)
class SketchConfig:
    """Similarity and LSH settings for near-duplicate detection.

    Two texts match if the Jaccard similarity of their `width`-word shingle sets is at least
    `threshold`. A candidate pair is verified exactly unless its estimated similarity is more than
    `margin` standard errors below the threshold.
    """

    width: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_registers: int = 5
    margin: float = 6.0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.width, self.bands, self.band_registers) < 1
        ):
            raise ValueError(
                "the threshold must be in (0, 1] and all counts must be positive"
            )

    @property
    def n_registers(self) -> int:
        """Number of registers in a sketch."""
        return self.bands * self.band_registers

    @property
    def miss_probability(self) -> float:
        """Probability that a pair exactly at the threshold shares no band (1.3e-7 by default)."""
        return (1 - self.threshold**self.band_registers) ** self.bands

    def hash_shingles(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat array of each text's distinct shingle hashes, and the count per text."""
        words = Words.lower_cased(texts)
        text_indices, columns = words.shingles(self.width)
        vocab_bytes = words.vocabulary.cast(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        # The trailing 0 is the hash of the padding token in the shingles of short texts.
        word_hashes = np.array(
            [*map(xxhash.xxh3_64_intdigest, vocab_bytes), 0], np.uint64
        )
        shingle_hashes = np.zeros(len(text_indices), np.uint64)
        for codes in columns:
            shingle_hashes = set_sketch.splitmix64(shingle_hashes + word_hashes[codes])
        return shingle_hashes, np.bincount(text_indices, minlength=len(texts))

    def shingles(self, text: Column | str) -> Column:
        """Return an array column with the hashes of each text's distinct shingles."""

        def list_shingles(texts: pa.Array) -> pa.Array:
            hashes, sizes = self.hash_shingles(texts)
            return pa.ListArray.from_arrays(
                counts_to_offsets(sizes), hashes.view(np.int64)
            )

        return make_text_udf(list_shingles, "array<long>")(text)

    def sketch(self, text: Column | str) -> Column:
        """Return a struct column of `n_shingles` and `registers` (two bytes per register)."""

        def sketch_texts(texts: pa.Array) -> pa.Array:
            hashes, sizes = self.hash_shingles(texts)
            splits = np.arange(SETS_PER_PASS, len(texts), SETS_PER_PASS)
            batches = zip(
                np.split(hashes, counts_to_offsets(sizes)[splits]),
                np.split(sizes, splits),
            )
            sketches = (
                set_sketch.sketch(*batch, self.n_registers) for batch in batches
            )
            registers = pa.array(
                [row.tobytes() for rows in sketches for row in rows], pa.binary()
            )
            return to_struct_array(n_shingles=sizes, registers=registers)

        return make_text_udf(sketch_texts, "n_shingles long, registers binary")(text)

    def buckets(self, registers: str) -> Column:
        """Return an array column of LSH bucket keys, one hash per band of registers."""
        band_bytes = 2 * self.band_registers
        bands = [
            substring(registers, 1 + i * band_bytes, band_bytes)
            for i in range(self.bands)
        ]
        return array(*(xxhash64(lit(i), band) for i, band in enumerate(bands)))

    def compare_sketches(self, nodes: pa.Table) -> Comparison:
        """Return a predicate that selects candidate pairs by estimated Jaccard similarity."""
        sizes = nodes["n_shingles"].to_numpy()
        registers = np.frombuffer(b"".join(nodes["registers"].to_numpy()), "<u2")
        registers = registers.reshape(len(nodes), self.n_registers)
        std_error = math.sqrt(self.threshold * (1 - self.threshold) / self.n_registers)
        min_estimate = self.threshold - self.margin * std_error - 1e-9

        def is_candidate(node: int, others: np.ndarray) -> np.ndarray:
            left = (registers[node], sizes[node])
            right = (registers[others], sizes[others])
            return set_sketch.estimate_jaccard(*left, *right) >= min_estimate

        return is_candidate

    def compare_texts(self, nodes: pa.Table) -> Comparison:
        """Return an exact Jaccard threshold predicate that compares shingles by words, not hashes."""
        text_indices, columns = Words.lower_cased(
            nodes["text"].combine_chunks()
        ).shingles(self.width)
        shingles = factorize_rows(*columns)
        sizes = np.bincount(text_indices, minlength=len(nodes))
        in_node = np.zeros(len(shingles), bool)
        # A shingle unique to one text counts toward the union but never the intersection.
        is_shared = np.bincount(shingles)[shingles] > 1
        shingles, counts = shingles[is_shared], np.bincount(
            text_indices[is_shared], minlength=len(nodes)
        )
        offsets = counts_to_offsets(counts)
        numerator, denominator = (
            Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()
        )

        def is_similar(node: int, others: np.ndarray) -> np.ndarray:
            def meets_threshold(overlap: np.ndarray, others: np.ndarray) -> np.ndarray:
                return denominator * overlap >= numerator * (
                    sizes[node] + sizes[others] - overlap
                )

            matches = meets_threshold(np.minimum(counts[node], counts[others]), others)
            if matches.any():
                others, node_shingles = (
                    others[matches],
                    shingles[offsets[node] : offsets[node + 1]],
                )
                in_node[node_shingles] = True
                hits = in_node[shingles[concat_ranges(offsets[others], counts[others])]]
                in_node[node_shingles] = False
                overlap = np.add.reduceat(
                    hits, counts_to_offsets(counts[others])[:-1], dtype=np.int64
                )
                matches[matches] = meets_threshold(overlap, others)
            return matches

        return is_similar


def find_near_duplicates(
    docs: DataFrame,
    config: SketchConfig = SketchConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Cluster near duplicates, adding `n_shingles`, `component_id` and `kept` to every row.

    Each full text is ASCII-lowercased and represented by its distinct word shingles. A text shorter
    than the shingle width has one shingle. A null text, or one without words, has none and matches
    nothing. `component_id` is the minimum id in the row's connected component, and `kept` is true
    if it equals the row's id. Duplicate rows get the same result. Rows are matched by text, never
    by id, and `component_id` is null only if every id in the component is null. Empty input gives
    empty output. Existing columns with the same names as the output columns are overwritten.
    """
    rows = pack_columns(docs, id=col(doc_id), text=col(text), digest=_text_digest(text))
    clusters = materialize_with_cleanup(
        docs.sparkSession, lambda: _cluster_texts(rows, config, block_bytes)
    )
    component_id = when(col("n_shingles") > 0, col("leader")).otherwise(col("id"))
    clusters = clusters.select("digest", "n_rows", "n_shingles", "leader")
    return unpack_columns(
        skew_safe_lookup(rows, clusters, ["digest"], demand=col("n_rows"), spread="id"),
        n_shingles=col("n_shingles"),
        component_id=component_id,
        kept=component_id.eqNullSafe(col("id")),
    )


def drop_near_duplicates(
    docs: DataFrame,
    config: SketchConfig = SketchConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Deduplicate each `find_near_duplicates` component to a single row with its minimum id.

    Exact duplicate rows are also removed. Rows without words match nothing, so all are kept.
    """
    rows = pack_columns(docs, id=col(doc_id), text=col(text), digest=_text_digest(text))
    clusters = materialize_with_cleanup(
        docs.sparkSession, lambda: _cluster_texts(rows, config, block_bytes)
    )
    duplicates = clusters.filter("has_copies AND n_shingles > 0").drop(
        "has_copies", "n_shingles"
    )
    joined = skew_safe_lookup(
        rows, duplicates, ["digest"], demand=col("n_rows"), spread="id", how="left"
    )
    canonical = joined.filter(
        col("root").isNotNull() & col("id").eqNullSafe(col("leader"))
    )
    row_number = F.row_number().over(Window.partitionBy("root").orderBy("digest"))
    canonical = canonical.withColumn("place", row_number).filter("place = 1")
    return unpack_columns(
        joined.filter(col("root").isNull()).select("row").union(canonical.select("row"))
    )


def _text_digest(text: str) -> Column:
    return substring(unhex(sha2(coalesce(text, lit("")), 256)), 1, 16)


def _cluster_texts(
    rows: DataFrame, config: SketchConfig, block_bytes: int
) -> DataFrame:
    """Assign each distinct text to a near-duplicate cluster.

    Returns `digest`, `n_rows`, `n_shingles`, `root` (the cluster's root node), `leader` (its
    minimum document id) and `has_copies`.
    """
    sketched = rows.select("id", "digest", config.sketch("text").alias("sketch"))
    nodes = sketched.groupBy("digest", "sketch.n_shingles", "sketch.registers")
    nodes = nodes.agg(F.min("id").alias("id"), count("*").alias("n_rows"))
    nodes = freeze(nodes.withColumn("node", monotonically_increasing_id()))

    bucket = explode(config.buckets("registers")).alias("group")
    members = _bucket_members(nodes.filter("n_shingles > 0").select(bucket, "node"))
    max_bucket_size = block_bytes // (2 * config.n_registers)
    if not members.filter(col("size") > max_bucket_size).isEmpty():
        members = _bucket_members(
            _prune_oversized_buckets(members, max_bucket_size, nodes, rows, config)
        )
    members = members.withColumn("n_bytes", lit(2 * config.n_registers))
    centralities = freeze(members.select("node", "centrality").distinct())
    candidates = freeze(nodes.join(broadcast_if_small(centralities), "node"))
    sketches = candidates.select("node", "n_shingles", "registers")
    candidate_edges = link_groups(
        members, sketches, config.compare_sketches, block_bytes
    )

    components = _add_root_self_edges(
        connected_components(candidate_edges)
    ).withColumnRenamed("root", "group")
    node_metadata = candidates.select("node", "digest", "id", "centrality")
    components = freeze(components.join(node_metadata, "node"))
    texts = _join_node_texts(components, rows)
    with_sizes = components.join(
        texts.select("node", octet_length("text").alias("n_bytes")), "node"
    )
    verified_edges = link_groups(
        freeze(with_sizes), texts, config.compare_texts, block_bytes
    )

    clustered = _add_root_self_edges(connected_components(verified_edges)).join(
        candidates.select("node", "id"), "node"
    )
    canonical_ids = with_group_minimum(clustered, "root", "id", "leader").drop("id")
    is_clustered = col("root").isNotNull()
    return nodes.join(canonical_ids, "node", "left").select(
        "digest",
        "n_rows",
        "n_shingles",
        coalesce("root", "node").alias("root"),
        when(is_clustered, col("leader")).otherwise(col("id")).alias("leader"),
        (is_clustered | (col("n_rows") > 1)).alias("has_copies"),
    )


def _join_node_texts(nodes: DataFrame, rows: DataFrame) -> DataFrame:
    """Look up each node's text. The join key includes the id to avoid skew from exact duplicates."""
    join_key = struct("digest", "id").alias("key")
    texts = rows.select(join_key, "text").join(
        broadcast_if_small(nodes.select(join_key, "node")), "key"
    )
    return freeze(texts.select("node", "text").dropDuplicates(["node"]))


def _prune_oversized_buckets(
    members: DataFrame,
    max_bucket_size: int,
    nodes: DataFrame,
    rows: DataFrame,
    config: SketchConfig,
) -> DataFrame:
    """Rebucket the members of buckets larger than `max_bucket_size` by their rare shingles.

    A match must share at least `threshold` of each text's shingles. With shingles ranked by
    descending frequency, two matching texts therefore share one at least that far down both
    rankings (the prefix filter of Chaudhuri et al., 2006). Those shingles become bucket keys if
    they are rare. Only texts made almost entirely of frequent shingles stay in oversized buckets.
    """
    is_oversized = col("size") > max_bucket_size
    oversized = members.filter(is_oversized)
    affected_nodes = freeze(
        nodes.select("node", "digest", "id").join(oversized, "node", "semi")
    )
    texts = _join_node_texts(affected_nodes, rows)
    shingle_sets = texts.select("node", config.shingles("text").alias("shingles"))
    shingle_sets = shingle_sets.withColumn(
        "needed", floor(size("shingles") * config.threshold)
    )
    shingles = freeze(
        shingle_sets.select(explode("shingles").alias("group"), "node", "needed")
    )
    shared_counts = freeze(
        shingles.groupBy("group").agg(count("*").alias("size")).filter("size > 1")
    )

    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(desc("size"), "group")
    )
    with_counts = skew_safe_lookup(
        shingles, shared_counts, ["group"], demand=col("size"), spread="node"
    )
    prefix_shingles = freeze(
        with_counts.withColumn("rank", rank).filter("rank >= needed")
    )
    unpruned = oversized.join(prefix_shingles.filter(is_oversized), "node", "semi")
    parts = (
        members.filter(~is_oversized),
        prefix_shingles.filter(~is_oversized),
        unpruned,
    )
    return freeze(
        reduce(DataFrame.union, (part.select("group", "node") for part in parts))
    )


def _bucket_members(assignments: DataFrame) -> DataFrame:
    """Return `group`, `node`, `size` and `centrality` for the members of non-singleton buckets.

    Near duplicates share many buckets, so buckets with identical members are deduplicated. A node's
    centrality is the total size of its buckets, and is highest for the text that the others are
    variants of.
    """
    buckets = assignments.groupBy("group").agg(
        count("*").alias("size"),
        F.min("node").alias("first"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    distinct_buckets = buckets.filter("size > 1").groupBy("size", "first", "roster")
    distinct_buckets = freeze(
        distinct_buckets.agg(F.min("group").alias("group")).select("group", "size")
    )
    centrality = F.sum("size").over(Window.partitionBy("node")).alias("centrality")
    members = skew_safe_lookup(
        assignments, distinct_buckets, ["group"], demand=col("size"), spread="node"
    )
    return freeze(members.select("group", "node", "size", centrality))


def _add_root_self_edges(components: DataFrame) -> DataFrame:
    return components.union(components.select("root").distinct().select("root", "root"))

"""Tokenize texts on ASCII whitespace (spaces, tabs, and line or page breaks)."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, regexp_count

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NO_WORD = -1


def word_count(text: Column | str) -> Column:
    """Count the words in a text column, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("long")


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + count)` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of `texts` and the offsets that delimit each text."""
    texts = texts.cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Assign zero-based ids to distinct rows of 32-bit columns, in order of first appearance."""
    rows = np.stack(columns, axis=1, dtype=np.int32, casting="same_kind")
    row_type = pa.binary(rows.itemsize * len(columns))
    packed = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.ravel())]
    )
    return packed.dictionary_encode().indices.to_numpy()


def first_occurrence_mask(ids: np.ndarray) -> np.ndarray:
    """Return a mask of the first occurrence of each id in the output of `factorize_rows`."""
    return np.diff(np.maximum.accumulate(ids), prepend=-1) > 0


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts, in their original order."""

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        """Tokenize an array of texts, which must not contain nulls."""
        token_lists = pc.ascii_split_whitespace(texts)
        encoded = token_lists.flatten().dictionary_encode()
        codes = encoded.indices.to_numpy()
        # Leading or trailing whitespace produces an empty token.
        non_empty = codes != encoded.dictionary.index("").as_py()
        counts = np.diff(counts_to_offsets(non_empty)[token_lists.offsets.to_numpy()])
        return cls(encoded.dictionary, codes[non_empty], counts)

    @classmethod
    def lower_cased(cls, texts: pa.Array) -> Words:
        """Tokenize texts after lowercasing ASCII letters only."""
        return cls.of(pc.ascii_lower(texts))

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each text in `codes`, followed by the final end offset."""
        return counts_to_offsets(self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(counts_to_offsets(values)[self.offsets])

    def only(self, mask: np.ndarray) -> Words:
        """Return the words of the texts selected by a boolean mask."""
        return Words(
            self.vocabulary, self.codes[mask.repeat(self.counts)], self.counts[mask]
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start of each sliding window of `width` words within a text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return np.arange(len(counts)).repeat(counts), concat_ranges(
            self.offsets[:-1], counts
        )

    def shingles(self, width: int) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each text's distinct shingles as text indices and `width` columns of word codes.

        A text shorter than `width` has one shingle, padded with `NO_WORD`. A text without words
        has none.
        """
        pad_counts = np.where(self.counts > 0, np.maximum(width - self.counts, 0), 0)
        codes = np.insert(self.codes, self.offsets[1:].repeat(pad_counts), NO_WORD)
        text_idx, starts = Words(
            self.vocabulary, codes, self.counts + pad_counts
        ).windows(width)
        columns = [codes[starts + offset] for offset in range(width)]
        is_first = first_occurrence_mask(factorize_rows(text_idx, *columns))
        return text_idx[is_first], [column[is_first] for column in columns]

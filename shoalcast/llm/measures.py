"""Text metrics used by the quality rules and the quality classifier."""

from __future__ import annotations

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoalcast.llm.words import Words, first_occurrence_mask, factorize_rows, utf8_bytes

SYMBOLS = "#*$%&|<>"
REPEAT_WINDOW = 3


class TextMetrics:
    """Lazily computed, cached metrics, each holding one count per text."""

    def __init__(self, texts: pa.Array):
        self.texts = texts

    def __len__(self) -> int:
        return len(self.texts)

    def only(self, mask: np.ndarray) -> TextMetrics:
        """Return the metrics for the texts selected by `mask`, reusing any cached values."""
        if mask.all():
            return self
        filtered = TextMetrics(self.texts.filter(mask))
        for name, value in vars(self).items():
            if isinstance(value, np.ndarray):
                setattr(filtered, name, value[mask])
            elif isinstance(value, Words):
                setattr(filtered, name, value.only(mask))
        return filtered

    @cached_property
    def words(self) -> Words:
        """The texts tokenized into words, with case preserved."""
        return Words.of(self.texts)

    @cached_property
    def n_words(self) -> np.ndarray:
        """Number of words."""
        return self.words.counts

    @cached_property
    def word_chars(self) -> np.ndarray:
        """Total length of all words, in code points."""
        return self._sum_over_words(pc.utf8_length(self.words.vocabulary))

    @cached_property
    def n_distinct_words(self) -> np.ndarray:
        """Number of distinct words."""
        text_idx, _ = self.words.windows(1)
        return self._count(
            text_idx[first_occurrence_mask(factorize_rows(text_idx, self.words.codes))]
        )

    @cached_property
    def n_lettered_words(self) -> np.ndarray:
        """Number of words containing at least one Unicode letter."""
        return self._sum_over_words(
            pc.match_substring_regex(self.words.vocabulary, r"\pL")
        )

    @cached_property
    def n_upper_words(self) -> np.ndarray:
        """Number of words with at least one uppercase letter and no lowercase letters."""
        return self._sum_over_words(pc.utf8_is_upper(self.words.vocabulary))

    @cached_property
    def n_repeat_words(self) -> np.ndarray:
        """Number of words covered by a word trigram that occurs more than once in the text."""
        text_idx, starts = self.words.windows(REPEAT_WINDOW)
        codes = self.words.codes
        ngram_ids = factorize_rows(
            text_idx, *(codes[starts + offset] for offset in range(REPEAT_WINDOW))
        )
        repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
        is_covered = np.zeros(len(codes), bool)
        is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
        return self.words.total(is_covered)

    @cached_property
    def n_symbols(self) -> np.ndarray:
        """Number of characters that are in `SYMBOLS`."""
        return self._count_characters(SYMBOLS)

    @cached_property
    def n_digits(self) -> np.ndarray:
        """Number of ASCII digits."""
        return self._count_characters(string.digits)

    @cached_property
    def n_stops(self) -> np.ndarray:
        """Number of full stops, exclamation marks and question marks."""
        return self._count_characters(".!?")

    @property
    def n_lines(self) -> np.ndarray:
        """Number of non-blank lines. Only a line feed counts as a line separator."""
        return self._line_counts[:, 0]

    @property
    def n_dup_lines(self) -> np.ndarray:
        """Number of non-blank lines that duplicate an earlier line in the text."""
        return self._line_counts[:, 1]

    @cached_property
    def _line_counts(self) -> np.ndarray:
        lines = pc.split_pattern(self.texts, "\n")
        is_non_blank = pc.not_equal(pc.ascii_ltrim_whitespace(lines.flatten()), "")
        text_idx = pc.list_parent_indices(lines).filter(is_non_blank).to_numpy()
        line_codes = (
            lines.flatten().dictionary_encode().indices.filter(is_non_blank).to_numpy()
        )
        is_duplicate = ~first_occurrence_mask(factorize_rows(text_idx, line_codes))
        return np.stack(
            [self._count(text_idx), self._count(text_idx[is_duplicate])], axis=1
        )

    def _count(self, text_idx: np.ndarray) -> np.ndarray:
        return np.bincount(text_idx, minlength=len(self))

    def _sum_over_words(self, values_by_code: pa.Array) -> np.ndarray:
        return self.words.total(
            values_by_code.to_numpy(zero_copy_only=False)[self.words.codes]
        )

    def _count_characters(self, ascii_characters: str) -> np.ndarray:
        data, offsets = utf8_bytes(self.texts)
        lookup_table = bytes(chr(byte) in ascii_characters for byte in range(256))
        match_positions = np.flatnonzero(
            np.frombuffer(data.tobytes().translate(lookup_table), bool)
        )
        return np.diff(np.searchsorted(match_positions, offsets))

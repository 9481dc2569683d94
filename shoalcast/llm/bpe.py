"""Byte-pair encoding and decoding with a vocabulary in the JSON format of `tokenizers`.

Texts are split into chunks at word boundaries, and each distinct chunk in a batch is encoded once
using the segment trees in `merge_tree`. `tokenizers` is used only for normalisation and
pre-tokenization, which depend on its Unicode tables.
"""

from __future__ import annotations

import json
import re
import string
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import lru_cache
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shoalcast.llm.frames import (
    limit_arrow_batch_size,
    to_struct_array,
    iter_text_slices,
)
from shoalcast.llm.merge_tree import REMOVED_SYMBOL, Merges, MergeTable
from shoalcast.llm.words import counts_to_offsets, utf8_bytes
from shoalcast.sources import files

CHUNK_CACHE_SIZE = 1 << 14

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)

# Punctuation that ends a word. The apostrophe is excluded because it can occur inside one.
_PUNCTUATION = string.punctuation.replace("'", "")

# Exclusive upper bound of the Latin, Greek and Cyrillic Unicode blocks.
_ALPHABETS_END = 0x530

# Surrogates never occur in valid text, so they are safe placeholders for added tokens.
_SURROGATE_CODE_POINTS = range(0xD800, 0xE000)


class BpeCodec:
    """Column functions that convert between text and token ids for one vocabulary, without a shuffle.

    Results match those of `tokenizers` for `encode(text, add_special_tokens=False)`, without
    truncation or padding, and for `decode(ids, skip_special_tokens=False)`.
    """

    def __init__(self, spark: SparkSession, config: Mapping[str, Any]):
        model = config["model"]
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        self._byte_level = config["decoder"] is not None
        empty_model = {
            "added_tokens": [],
            "model": {"type": "BPE", "vocab": {}, "merges": []},
        }
        self._splitter = json.dumps({**config, **empty_model})
        _check_supported(config, _build_pre_tokenizer(self._splitter))

        vocab = model["vocab"]
        pairs = (
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        )
        merges = {
            (vocab[a], vocab[b]): (rank, vocab[a + b])
            for rank, (a, b) in enumerate(pairs)
        }
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        to_bytes = _build_byte_decoder() if self._byte_level else str.encode
        token_bytes = [
            to_bytes(id_to_token[i]) if i in id_to_token else None
            for i in range(max(id_to_token) + 1)
        ]

        limit_arrow_batch_size(spark)
        self._word_end = model.get("end_of_word_suffix") or ""
        self._model = spark.sparkContext.broadcast((vocab, merges))
        self._spellings = spark.sparkContext.broadcast(
            pa.array(token_bytes, pa.binary())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BpeCodec:
        """Load a tokenizer file from any Spark-supported file system. Executors need no local copy."""
        return cls(spark, json.loads(files.read_text(spark, path)))

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as an array<int> of token ids. Null text yields an empty array."""
        return self._encode(text, "array<int>", lambda ids: ids)

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text, skipping null and unknown ids. A null array is treated as empty.

        If the tokenizer has no decoder, tokens are joined with spaces. A byte-level decoder
        restores the original bytes and replaces invalid UTF-8 with U+FFFD.
        """
        return arrow_udf(self._decoder(), "string")(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of `token_ids` and their `decoded` text, computed in one Python worker."""
        decode = self._decoder()
        schema = "token_ids array<int>, decoded string"
        return self._encode(
            text,
            schema,
            lambda ids: to_struct_array(token_ids=ids, decoded=decode(ids)),
        )

    def _encode(
        self,
        text: Column | str,
        return_type: str,
        postprocess: Callable[[pa.Array], pa.Array],
    ) -> Column:
        model = self._model
        config_json = self._splitter
        added_tokens = self._added
        word_suffix = self._word_end

        def encode_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encode = _Encoder(
                *model.value,
                _build_pre_tokenizer(config_json),
                added_tokens,
                word_suffix,
            ).encode
            for texts in batches:
                yield pa.concat_arrays(
                    [postprocess(encode(part)) for part in iter_text_slices(texts)]
                )

        return arrow_udf(encode_texts, return_type)(text)

    def _decoder(self) -> Callable[[pa.Array], pa.Array]:
        token_bytes = self._spellings
        separator = b"" if self._byte_level else b" "

        def decode_ids(id_lists: pa.Array) -> pa.Array:
            flat_ids = id_lists.flatten().fill_null(-1).to_numpy()
            is_unknown = (flat_ids < 0) | (flat_ids >= len(token_bytes.value))
            tokens = token_bytes.value.take(pa.array(flat_ids, mask=is_unknown))
            offsets = counts_to_offsets(
                id_lists.value_lengths().fill_null(0).to_numpy()
            )
            if tokens.null_count:
                offsets = counts_to_offsets(
                    tokens.is_valid().to_numpy(zero_copy_only=False)
                )[offsets]
            joined = pc.binary_join(
                pa.ListArray.from_arrays(offsets, tokens.drop_null()), separator
            )
            texts = [text.decode(errors="replace") for text in joined.to_pylist()]
            return pa.array(texts, pa.string())

        return decode_ids


class _Encoder:
    """Per-task BPE encoder and its lookup tables."""

    def __init__(
        self,
        ids: Mapping[str, int],
        merges: Merges,
        pre_tokenize: Callable[[str], list[str]],
        added_tokens: Mapping[str, int],
        word_suffix: str,
    ):
        self.table = MergeTable(merges)
        self.split = lru_cache(CHUNK_CACHE_SIZE)(pre_tokenize)
        self.stand_ins = {
            token: chr(cp) for token, cp in zip(added_tokens, _SURROGATE_CODE_POINTS)
        }
        added_pattern = "|".join(
            map(re.escape, sorted(added_tokens, key=len, reverse=True))
        )
        self.around_added = re.compile(f"({added_pattern or '(?!)'})").split

        # Fast path: most chunks are a single run of letters and can be translated per character.
        (bare_word,), (spaced_word,) = pre_tokenize("a"), pre_tokenize(" a")
        letters = filter(str.isalpha, map(chr, range(_ALPHABETS_END)))
        probes = {letter: pre_tokenize(f"a{letter}a") for letter in letters}
        letter_map = {
            letter: words[0][1:-1]
            for letter, words in probes.items()
            if len(words) == 1
        }
        self.is_plain = re.compile(f" ?[{''.join(letter_map)}]+").fullmatch
        self.spelling = str.maketrans(
            letter_map | {" ": spaced_word.removesuffix(bare_word)}
        )

        # Symbol ids by code point: row 0 is non-final, row 1 is word-final. The last column is the
        # fallback for out-of-range characters.
        alphabet = {token[0] for token in ids}
        char_ids = {
            c: (ids.get(c, REMOVED_SYMBOL), ids.get(c + word_suffix, REMOVED_SYMBOL))
            for c in alphabet
        }
        char_ids |= {
            self.stand_ins[token]: (token_id, token_id)
            for token, token_id in added_tokens.items()
        }
        self.symbols = np.full((2, ord(max(char_ids)) + 2), REMOVED_SYMBOL, np.int32)
        self.symbols[:, list(map(ord, char_ids))] = np.transpose(
            list(char_ids.values())
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = utf8_bytes(texts)
        chunk_offsets = self._cuts(data, offsets)
        buffers = pa.py_buffer(chunk_offsets), pa.py_buffer(data)
        chunks = pa.LargeStringArray.from_buffers(
            len(chunk_offsets) - 1, *buffers
        ).dictionary_encode()
        distinct_chunks = chunks.dictionary.to_numpy(zero_copy_only=False)
        ids = self._encode_chunks(distinct_chunks).take(chunks.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(chunk_offsets.searchsorted(offsets)), ids.values
        )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of the chunk boundaries.

        Texts are split before a word's leading space or newline and before its trailing punctuation.
        """

        def byte_mask(byte_values: Iterable[int]) -> np.ndarray:
            table = np.isin(np.arange(256), list(byte_values)).tobytes()
            return np.frombuffer(data.tobytes().translate(table), bool)

        added_bytes = [token.encode() for token in self.stand_ins]
        cannot_start_word = byte_mask(
            [*range(33), *_SPACE_LEAD_BYTES, *(token[0] for token in added_bytes)]
        )
        is_punctuation = byte_mask(set(_PUNCTUATION.encode()).difference(*added_bytes))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[:-2] = byte_mask(b" \n")[:-1] & ~cannot_start_word[1:]
        # Trailing whitespace in one text must not be treated as a prefix of the next text's first word.
        is_boundary[offsets - 1] = False
        is_boundary[1:-1] |= (
            byte_mask(string.ascii_letters.encode())[:-1] & is_punctuation[1:]
        )
        is_boundary[offsets] = True
        return np.flatnonzero(is_boundary)

    def _encode_chunks(self, chunks: np.ndarray) -> pa.ListArray:
        words, word_offsets = [], [0]
        for chunk in chunks:
            if self.is_plain(chunk):
                words.append(chunk.translate(self.spelling))
            else:
                words += self._split_chunk(chunk)
            word_offsets.append(len(words))

        code_points = np.frombuffer(
            "".join(words).encode("utf-32-le", "surrogatepass"), "<u4"
        )
        offsets = counts_to_offsets(np.fromiter(map(len, words), np.int64))
        symbols = self.symbols[0].take(code_points, mode="clip")
        symbols[offsets[1:] - 1] = self.symbols[1].take(
            code_points[offsets[1:] - 1], mode="clip"
        )
        symbols, offsets = (
            symbols[symbols != REMOVED_SYMBOL],
            counts_to_offsets(symbols != REMOVED_SYMBOL)[offsets],
        )

        ids = self.table.merge_words(symbols, np.diff(offsets)).astype(np.int32)
        keep_mask = ids != REMOVED_SYMBOL
        return pa.ListArray.from_arrays(
            counts_to_offsets(keep_mask)[offsets[word_offsets]], ids[keep_mask]
        )

    def _split_chunk(self, chunk: str) -> list[str]:
        words = []
        for piece in self.around_added(chunk):
            words += (
                [self.stand_ins[piece]]
                if piece in self.stand_ins
                else self.split(piece)
            )
        return words


def _build_pre_tokenizer(config_json: str) -> Callable[[str], list[str]]:
    tokenizer = tokenizers.Tokenizer.from_str(config_json)
    normalize = (
        tokenizer.normalizer.normalize_str if tokenizer.normalizer is not None else str
    )
    if tokenizer.pre_tokenizer is None:
        raise ValueError("the tokenizer must split texts into words")
    pre_tokenize = tokenizer.pre_tokenizer.pre_tokenize_str
    return lambda text: [word for word, _ in pre_tokenize(normalize(text))]


def _build_byte_decoder() -> Callable[[str], bytes]:
    """Build a decoder for the byte-level alphabet, which maps bytes without a glyph to U+0100 and up."""
    printable = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
    ]
    remapped = sorted(set(range(256)) - set(printable))
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + n): b for n, b in enumerate(remapped)
    }

    def token_to_bytes(token: str) -> bytes:
        return (
            bytes(map(char_to_byte.get, token))
            if char_to_byte.keys() >= set(token)
            else token.encode()
        )

    return token_to_bytes


def _check_supported(
    config: Mapping[str, Any], pre_tokenize: Callable[[str], list[str]]
) -> None:
    model = config["model"]
    decoder = config["decoder"]
    options = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    unsupported = [option for option in options if model.get(option)]
    if model.get("type") != "BPE":
        unsupported.append("a model other than BPE")
    if decoder is not None and decoder["type"] != "ByteLevel":
        unsupported.append(f"the decoder {decoder['type']}")
    for token in config["added_tokens"]:
        flags = (
            token[flag] for flag in ("single_word", "lstrip", "rstrip", "normalized")
        )
        if " " in token["content"] or any(flags):
            unsupported.append(f"the matching rules of {token['content']}")
    if len(config["added_tokens"]) > len(_SURROGATE_CODE_POINTS):
        unsupported.append(f"over {len(_SURROGATE_CODE_POINTS)} added tokens")
    chunks = [
        "Two",
        *(f"{char}a" for char in _PUNCTUATION),
        ". ",
        " words",
        " 12.\n",
        "\nend",
    ]
    if pre_tokenize("".join(chunks)) != [
        word for chunk in chunks for word in pre_tokenize(chunk)
    ]:
        unsupported.append("words that span a space")
    if unsupported:
        raise ValueError(f"not supported: {', '.join(unsupported)}")

"""Tests for byte-pair encoding and decoding."""

from __future__ import annotations

import hashlib
import json
import os
import random
from itertools import pairwise
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shoalcast.llm import queries
from shoalcast.llm.bpe import BpeCodec
from shoalcast.llm.merge_tree import REMOVED_SYMBOL, MergeTable
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_key,
    documents,
    frame,
    read_rows,
    relaxed_settings,
)

TEXT_FRAGMENTS = [
    *"aB1'.<é\u0301Σİ你🙂",
    " ",
    " ",
    "\n",
    "\t",
    "\u00a0",
    "\u2003",
    "\x1c",
    "'ll",
    "the",
]
SPECIAL_TOKENS = ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>"]


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_bpe_merge(symbols, merges):
    while candidates := [
        (merges[p], pos) for pos, p in enumerate(pairwise(symbols)) if p in merges
    ]:
        (_, merged_id), pos = min(candidates)
        symbols = [*symbols[:pos], merged_id, *symbols[pos + 2 :]]
    return symbols


symbol_ids = st.integers(0, 4)


@pytest.mark.parametrize("copies", [1, 30], ids=["one by one", "side by side"])
@given(
    st.lists(st.lists(symbol_ids, max_size=40)),
    st.dictionaries(st.tuples(symbol_ids, symbol_ids), symbol_ids),
)
@relaxed_settings
def test_merge_table_matches_reference_bpe(copies, words, rules):
    merges = {
        pair: (rank, merged_id) for rank, (pair, merged_id) in enumerate(rules.items())
    }
    symbols = np.array(sum(words, []) * copies)
    lengths = np.array([*map(len, words)] * copies, int)
    merged = MergeTable(merges).merge_words(symbols, lengths)
    expected = [
        symbol for word in words for symbol in reference_bpe_merge(word, merges)
    ]
    assert merged[merged != REMOVED_SYMBOL].tolist() == expected * copies


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_encode_and_decode_match_tokenizers_library(spark, name):
    rng = random.Random(5)
    texts = EDGE_CASE_TEXTS + [
        "".join(rng.choices(TEXT_FRAGMENTS + SPECIAL_TOKENS, k=12)) for _ in range(3000)
    ]
    texts += [f"{c} {c}{c} a{c}, {c}b" for c in map(chr, range(0x600))]
    path = tokenizer_path(name)
    codec = BpeCodec.load(spark, path)
    reference = Tokenizer.from_file(path)
    encoded_df = documents(spark, texts).select(codec.encode("text").alias("ids"))
    for text, (ids, decoded) in zip(
        texts, encoded_df.select("ids", codec.decode("ids")).collect()
    ):
        assert ids == reference.encode(text or "", add_special_tokens=False).ids
        assert decoded == reference.decode(ids, skip_special_tokens=False)
        assert decoded == (text or "") or name.startswith("word")


def test_decode_handles_nulls_invalid_ids_and_empty_input(spark):
    codec = BpeCodec.load(spark, tokenizer_path("byte_bpe_50k.json"))
    ids_df = frame(
        spark, [(None,), ([64, None, -1, 10**6, 65],), ([127],)], "ids array<int>"
    )
    assert [text for (text,) in ids_df.select(codec.decode("ids")).collect()] == [
        "",
        "ab",
        "\ufffd",
    ]
    assert (
        documents(spark, []).select(codec.decode(codec.encode("text"))).collect() == []
    )


def test_rejects_unsupported_tokenizer_config(spark):
    config = json.loads(Path(tokenizer_path("byte_bpe_50k.json")).read_text())
    config["pre_tokenizer"]["use_regex"] = False
    config["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout, words that span a space"):
        BpeCodec(spark, config)


def test_tokenize_overwrites_existing_output_column(spark):
    docs_df = documents(spark, ["a b", "a b"]).withColumn("token_ids", lit("old"))
    assert [row.token_ids for row in queries.tokenize(docs_df).collect()] == [
        [320, 321]
    ] * 2


def test_token_digest_query_matches_reference_and_encodes_once(spark, small_dir):
    reference = Tokenizer.from_file(tokenizer_path(queries.TOKENIZER_FILE))
    result_df = queries.compute_token_digests(spark, small_dir)
    digests = collect_by_key(result_df)
    for doc in read_rows(small_dir, "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        expected = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        assert list(digests[doc["doc_id"]]) == [doc["doc_id"], len(ids), *expected]
    assert (
        result_df._jdf.queryExecution().sparkPlan().toString().count("encode_texts(")
        == 1
    )

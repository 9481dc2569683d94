"""Classify URLs with allow/block rules, falling back to weighted keyword matching."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    when,
)

from shoalcast.llm.frames import pack_columns, unpack_columns

ALLOW, BLOCK = "allow", "block"

_HOST_AND_PATH = r"://([^/?#]*)([^?#]*)"
_HITS_SCHEMA = "strict_hits int, soft_hits int, soft_weight int, terms array<string>"


@dataclass(frozen=True)
class Vocabulary:
    """Blocklist terms for URL filtering.

    A URL is blocked if it contains any `strict` term, or if the weights of its distinct `soft`
    terms sum to at least `soft_limit`.
    """

    strict: Sequence[str]
    soft: Mapping[str, int]
    soft_limit: int = 3

    def __post_init__(self) -> None:
        if not all(0 < weight < self.soft_limit for weight in self.soft.values()):
            raise ValueError(
                "a soft term must weigh more than nothing and less than the limit"
            )
        if not all(
            term and term == term.lower() for term in (*self.strict, *self.soft)
        ):
            raise ValueError("terms must be lower-case and not empty")


# Keywords that indicate adult, gambling, online pharmacy, piracy, advertising and spam sites. Soft
# terms also have benign uses; those with weight 1 are usually benign.
_STRICT_TERMS = "camgirls hentai keygen onlinecasino porn porno warez xxx"
_SOFT_TERMS_BY_WEIGHT = {
    2: "ads adserver adult bets betting casino cialis crack erotic escort fetish gambling jackpot "
    "nude payday pills poker roulette sex sexy slots spam torrent viagra",
    1: "bet bonus cams cheap click dating farm free girls hot loans pharmacy replica track win",
}
DEFAULT_VOCABULARY = Vocabulary(
    strict=_STRICT_TERMS.split(),
    soft={
        term: weight
        for weight, terms in _SOFT_TERMS_BY_WEIGHT.items()
        for term in terms.split()
    },
)


def term_hits(url_col: Column | str, vocabulary: Vocabulary) -> Column:
    """Return a struct of a URL's distinct matched terms, strict and soft counts, and soft weight.

    A single Aho-Corasick pass over the percent-decoded, lowercased URL finds all terms. A match
    counts only if no letter is adjacent, so `sex` matches `sex-chat` and `sex4u` but not `essex`.
    """
    strict_terms = frozenset(vocabulary.strict)
    soft_weights = {
        term: weight
        for term, weight in vocabulary.soft.items()
        if term not in strict_terms
    }
    count_fields = [
        (name, pa.int32()) for name in ("strict_hits", "soft_hits", "soft_weight")
    ]
    result_type = pa.struct([*count_fields, ("terms", pa.list_(pa.string()))])

    def match_url(
        automaton: ahocorasick.Automaton, url: str | None
    ) -> tuple[int, int, int, list[str]]:
        text = unquote(url or "").lower()
        padded = f" {text} "
        matches = {
            term
            for end_idx, term in (automaton.iter(text) if len(automaton) else ())
            if not (
                padded[end_idx + 1 - len(term)].isalpha()
                or padded[end_idx + 2].isalpha()
            )
        }
        weights = [soft_weights[term] for term in matches - strict_terms]
        return len(matches & strict_terms), len(weights), sum(weights), sorted(matches)

    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in (*strict_terms, *soft_weights):
            automaton.add_word(term, term)
        automaton.make_automaton()
        for urls in batches:
            yield pa.array(
                [match_url(automaton, url) for url in urls.to_pylist()], result_type
            )

    return arrow_udf(find_terms, _HITS_SCHEMA)(url_col)


def classify_urls(
    pages_df: DataFrame,
    rules: Mapping[str, str] | None = None,
    vocabulary: Vocabulary = DEFAULT_VOCABULARY,
    url_col: str = "url",
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict` and the `term_hits` fields, without a shuffle.

    The host spans from the first `://` to the next `/`, `?` or `#`, with ASCII letters lowercased;
    the path continues to the next `?` or `#`. `rules` maps `host/path` to `allow` or `block` and is
    inlined in the query plan. A rule matches URLs on its host or any subdomain whose path starts
    with the rule's path. The longest matching rule takes precedence, with ties broken by the longer
    host. If no rule matches, `rule` is null and the vocabulary determines the verdict.

    A URL that is null or lacks `://` has an empty host and path; a null URL matches no terms and is
    allowed. Terms are matched against the full URL, independently for each row. Empty input produces
    empty output. Existing columns with the same names as the output columns are overwritten.
    """
    url = coalesce(col(url_col), lit(""))
    host = regexp_extract(url, _HOST_AND_PATH, 1)
    parsed_df = pack_columns(
        pages_df,
        host=translate(host, string.ascii_uppercase, string.ascii_lowercase),
        path=regexp_extract(url, _HOST_AND_PATH, 2),
        hits=term_hits(url_col, vocabulary),
    ).withColumn("ruling", _match_longest_rule(col("host"), col("path"), rules or {}))
    hit_cols = {
        name: col("hits")[name] for name in parsed_df.schema["hits"].dataType.names
    }
    blocked_by_terms = (hit_cols["strict_hits"] > 0) | (
        hit_cols["soft_weight"] >= vocabulary.soft_limit
    )
    return unpack_columns(
        parsed_df,
        host=col("host"),
        path=col("path"),
        rule=col("ruling.rule"),
        verdict=coalesce(
            "ruling.verdict", when(blocked_by_terms, BLOCK).otherwise(ALLOW)
        ),
        **hit_cols,
    )


def _match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    rule_exprs = []
    for rule in sorted(
        rules, key=lambda rule: (len(rule), rule.find("/")), reverse=True
    ):
        rule_host, slash, rule_path = rule.partition("/")
        if not (rule_host and slash) or rules[rule] not in (ALLOW, BLOCK):
            raise ValueError(
                f"expected host/path and allow or block, got {rule}: {rules[rule]}"
            )
        host_matches = (host == rule_host.lower()) | host.endswith(
            f".{rule_host.lower()}"
        )
        rule_struct = struct(lit(rule).alias("rule"), lit(rules[rule]).alias("verdict"))
        rule_exprs.append(
            when(host_matches & path.startswith(slash + rule_path), rule_struct)
        )
    return coalesce(
        *rule_exprs, lit(None).cast("struct<rule: string, verdict: string>")
    )

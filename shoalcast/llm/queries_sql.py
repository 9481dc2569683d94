"""Brute-force DuckDB implementations of the corpus queries that can be expressed in SQL."""

from __future__ import annotations

from shoalcast.llm.queries import SITE_RULES
from shoalcast.llm.url_filter import DEFAULT_VOCABULARY

_WORD = r"'[^\x20\x09-\x0D]+'"


def _ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def _values_clause(rows: dict) -> str:
    return "VALUES " + ", ".join(map(repr, rows.items()))


URL_VERDICTS = rf"""
WITH rules(rule, verdict) AS ({_values_clause(SITE_RULES)}),
vocabulary(term, weight) AS (
    {_values_clause(dict.fromkeys(DEFAULT_VOCABULARY.strict, 0) | DEFAULT_VOCABULARY.soft)}
),
parsed AS (
    SELECT page_id, lower(url_decode(url)) AS decoded,
           coalesce({_ascii_lower_sql("regexp_extract(url, '://([^/?#]*)', 1)")}, '') AS host,
           coalesce(regexp_extract(url, '://[^/?#]*([^?#]*)', 1), '') AS path
    FROM pages
)
SELECT page_id, host, path, rule,
       coalesce(verdict, if(strict_hits > 0 OR soft_weight >= 3, 'block', 'allow')) AS verdict,
       hits.*
FROM parsed
LEFT JOIN LATERAL (
    SELECT * FROM rules
    WHERE ends_with('.' || host, '.' || split_part(rule, '/', 1))
      AND starts_with(path, rule[instr(rule, '/'):])
    ORDER BY length(rule) DESC LIMIT 1
) ON true,
LATERAL (
    SELECT count(*) FILTER (weight = 0)::INT AS strict_hits,
           count(*) FILTER (weight > 0)::INT AS soft_hits,
           coalesce(sum(weight), 0)::INT AS soft_weight,
           coalesce(list(term ORDER BY term), []) AS terms
    FROM vocabulary WHERE list_contains(regexp_extract_all(decoded, '\pL+'), term)
) AS hits
"""

NEAREST_VECTORS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS v
    FROM embeddings
    WHERE len(embedding) = len([x FOR x IN embedding IF isfinite(x)])
),
scores AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_dot_product(q.v, c.v)::BIGINT AS score
    FROM vectors q JOIN vectors c ON q.vec_id % 100 = 0 AND q.vec_id <> c.vec_id
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INT AS rank,
       vec_id, score
FROM scores QUALIFY rank <= 10
"""

NEAR_DUPLICATE_GROUPS = f"""
WITH RECURSIVE split AS (
    SELECT doc_id, regexp_extract_all({_ascii_lower_sql("text")}, {_WORD}) AS w FROM documents
),
shingles AS (
    SELECT DISTINCT doc_id,
        unnest([array_to_string(w[i:i + 3], ' ') FOR i IN range(1, greatest(len(w) - 2, 2))]) AS s
    FROM split WHERE len(w) > 0
),
sized AS (SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles),
links AS (
    SELECT a.doc_id AS here, b.doc_id AS there
    FROM sized a JOIN sized b ON a.s = b.s AND a.doc_id <> b.doc_id
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
),
reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION SELECT doc_id, there FROM reach JOIN links ON reached = here
)
SELECT doc_id, (SELECT count(*) FROM shingles s WHERE s.doc_id = reach.doc_id) AS n_shingles,
       min(reached) AS component_id, doc_id = min(reached) AS kept
FROM reach GROUP BY doc_id
"""

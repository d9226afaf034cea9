"""DuckDB reference queries for the corpus jobs that can be expressed in SQL."""

from ebbcast.llm.settings import URL_RULES

EXACT_DUPLICATES_SQL = """
SELECT doc_id, max(doc_id) OVER equals AS keep_id, count(*) OVER equals AS group_size,
       doc_id = max(doc_id) OVER equals AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW equals AS (PARTITION BY coalesce(text, ''))"""

_RULE_VALUES = ", ".join(
    "('{host}', '{path}', '{verdict}')".format(**rule) for rule in URL_RULES
)

URL_VERDICTS_SQL = f"""
WITH rules(host, path, verdict) AS (VALUES {_RULE_VALUES}),
addresses AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages)
SELECT a.page_id, a.host, a.path, r.host || r.path AS rule, coalesce(r.verdict, 'allow') AS verdict
FROM addresses a
LEFT JOIN rules r ON ends_with('.' || a.host, '.' || r.host) AND starts_with(a.path, r.path)
QUALIFY row_number() OVER (PARTITION BY a.page_id ORDER BY length(r.host || r.path) DESC) = 1"""

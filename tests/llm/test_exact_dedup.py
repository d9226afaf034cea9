"""Tests for exact deduplication and its heavy-hitter summary."""

import random
from collections import Counter, defaultdict

import pytest

from ebbcast.llm import jobs, jobs_sql
from ebbcast.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    misra_gries,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_corpus_df,
    sort_rows,
    sha256,
    run_corpus_sql,
)
from tests.support import get_test_data_dir, collect_sorted_rows

LONG_TEXT = "word " * 200_000
TEXTS = (
    ["hot"] * 60
    + ["warm"] * 9
    + ["Warm", "warm ", LONG_TEXT, LONG_TEXT, LONG_TEXT + "x", *EDGE_CASE_TEXTS]
)
ROWS = [
    *enumerate(TEXTS),
    (59, "hot"),
    (None, "warm"),
    (None, "nameless"),
    (3, "same id"),
]


def reference_exact_dedup(rows):
    groups = defaultdict(list)
    for doc_id, text in rows:
        groups[text or ""].append(doc_id)
    for text, ids in groups.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield from (
            (doc_id, keep_id, len(ids), doc_id == keep_id, sha256(text))
            for doc_id in ids
        )


@pytest.mark.parametrize("counters", [3, 1024])
def test_heavy_hitter_split_does_not_affect_result(spark, counters):
    result = mark_exact_duplicates(make_corpus_df(spark, "documents", ROWS), counters)
    assert collect_sorted_rows(result) == sort_rows(reference_exact_dedup(ROWS))
    assert_no_python_udfs(result)


def test_drop_duplicates_keeps_one_full_row_per_text(spark):
    docs = make_corpus_df(spark, "documents", ROWS)
    deduplicated = drop_exact_duplicates(docs, counters=3)
    assert deduplicated.columns == docs.columns
    actual = [
        (doc_id, sha256(text or ""))
        for doc_id, text in collect_sorted_rows(deduplicated, "doc_id", "text")
    ]
    assert sort_rows(actual) == sort_rows(
        {(row[1], row[4]) for row in reference_exact_dedup(ROWS)}
    )


def test_misra_gries_respects_size_and_error_bounds(spark):
    rng = random.Random(0)
    values = [str(int(rng.paretovariate(0.6))) for _ in range(3000)]
    docs = make_corpus_df(spark, "documents", list(enumerate(values)))
    summary = dict(misra_gries(docs, "text", counters=9, block_rows=200).collect())
    assert len(summary) <= 9
    for value, count in Counter(values).items():
        assert count - len(values) / 10 <= summary.get(value, 0) <= count


def test_empty_input_returns_no_rows(spark):
    docs = make_corpus_df(spark, "documents", [])
    assert (
        mark_exact_duplicates(docs).count() == drop_exact_duplicates(docs).count() == 0
    )


def test_job_matches_reference_sql(spark):
    data_dir = get_test_data_dir("sf0.001")
    assert collect_sorted_rows(
        jobs.find_exact_duplicates(spark, data_dir)
    ) == run_corpus_sql(jobs_sql.EXACT_DUPLICATES_SQL, data_dir)

"""Tests for substring deduplication against a reference that indexes every n-gram."""

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ebbcast.llm import jobs, recompression
from ebbcast.llm.batches import find_run_starts, mix64
from ebbcast.llm.recompression import compute_window_anchors
from ebbcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    sha256,
    split,
    run_corpus_sql,
    words,
)
from tests.support import get_test_data_dir, collect_sorted_rows


def reference_substring_dedup(rows, window):
    def iter_ngrams(tokens):
        return (tuple(tokens[i : i + window]) for i in range(len(tokens) - window + 1))

    min_doc_ids = {}
    for doc_id, text in rows:
        for ngram in iter_ngrams(split(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        tokens, removed_positions = split(text), set()
        for i, ngram in enumerate(iter_ngrams(tokens)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(i, i + window))
        deduped_text = " ".join(
            token for i, token in enumerate(tokens) if i not in removed_positions
        )
        yield doc_id, len(tokens), len(removed_positions), deduped_text


def assert_matches_reference(spark, rows, window):
    result_df = remove_repeated_passages(
        make_corpus_df(spark, "documents", rows), window
    )
    expected = sort_rows(reference_substring_dedup(rows, window))
    assert (
        collect_sorted_rows(result_df, "doc_id", "n_words", "n_removed", "text")
        == expected
    )


def names(token_ids):
    return mix64(np.array(token_ids, np.uint64) + 1)


RUNS = st.lists(
    st.tuples(st.integers(0, 3), st.sampled_from([1, 1, 1, 2, 3, 30])), max_size=70
).map(lambda runs: [symbol for symbol, length in runs for _ in range(length)])


@settings(max_examples=300, deadline=None)
@given(RUNS, RUNS, RUNS, st.sampled_from([1, 3, 20, 50, 120]))
def test_anchor_depends_only_on_its_window(prefix, passage, suffix, window):
    standalone = compute_window_anchors(names(passage), window)
    embedded = compute_window_anchors(names(prefix + passage + suffix), window)
    assert (
        standalone.tolist()
        == embedded[len(prefix) : len(prefix) + len(standalone)].tolist()
    )


def test_anchors_are_sparse_and_rarely_collide():
    anchors = compute_window_anchors(
        names(np.random.default_rng(0).zipf(1.2, 100_000)), 50
    )
    run_anchors = anchors[find_run_starts(anchors)]
    assert len(run_anchors) < len(anchors) / 12
    assert len(set(run_anchors)) > 0.97 * len(run_anchors)


def test_chunked_recompression_preserves_anchors(monkeypatch):
    token_hashes = names(np.random.default_rng(1).integers(0, 9, 3000))
    expected = compute_window_anchors(token_hashes, 50)
    monkeypatch.setattr(recompression, "_PIECE_WINDOWS", 71)
    assert compute_window_anchors(token_hashes, 50).tolist() == expected.tolist()


def test_injected_duplicates_and_edge_case_rows_match_reference(spark):
    rng = random.Random(1)
    source = words(rng, 400)
    long_doc = words(rng, 60_000)
    texts = [
        source,
        source,
        long_doc,
        long_doc[30_000:30_050],
        source[:200] + ["edit"] + source[201:],
    ]
    for length in (49, 50, 51, 99, 100, 160) * 6:
        start = rng.randrange(400 - length)
        texts.append(
            words(rng, rng.randrange(60))
            + source[start : start + length]
            + words(rng, 9)
        )
    repeated_passage = words(rng, 70)
    texts += [
        repeated_passage * 2,
        ["la"] * 49,
        ["la"] * 50,
        ["la"] * 300,
        ["a", "b"] * 60,
        ["b", "a"] * 25,
    ]
    rows = list(
        enumerate([*map(" ".join, texts), "\n\t ".join(source), *EDGE_CASE_TEXTS], -3)
    )
    same_id_text = " ".join(words(rng, 80))
    rows += [
        rows[1],
        (None, rows[0][1]),
        (900, same_id_text),
        (900, f"{rows[0][1]} {same_id_text}"),
    ]
    rng.shuffle(rows)
    assert_matches_reference(spark, rows, 50)


@pytest.mark.parametrize("window", [2, 18])
def test_random_repeats_in_two_word_vocabulary_match_reference(spark, window):
    rng = random.Random(window)
    rows = [
        (doc_id, " ".join(rng.choices("aab", k=rng.randrange(200))))
        for doc_id in range(60)
    ]
    assert_matches_reference(spark, rows, window)


def test_empty_input(spark):
    assert_matches_reference(spark, [], 50)


def test_find_repeated_passages_on_sample_corpus(spark):
    data_dir = get_test_data_dir("sf0.001")
    expected = reference_substring_dedup(
        run_corpus_sql("SELECT doc_id, text FROM documents", data_dir), 50
    )
    result = collect_sorted_rows(jobs.find_repeated_passages(spark, data_dir))
    assert [row[:4] for row in result] == [
        (*row[:3], sha256(row[3])) for row in expected
    ]
    assert all(sum(end - start for start, end in row[4]) == row[2] for row in result)

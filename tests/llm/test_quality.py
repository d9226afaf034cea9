"""Tests for quality metrics against a Python reference, and for the threshold risk bound."""

import math
import random
from collections import Counter
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ebbcast.llm import jobs
from ebbcast.llm.quality import (
    RiskBound,
    binomial_log_cdf,
    calibrate_thresholds,
    drop_low_quality,
    evaluate_quality,
)
from ebbcast.llm.quality_signals import BASE_COUNTS
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_no_python_udfs,
    make_corpus_df,
    sort_rows,
    generate_text,
    split,
    run_corpus_sql,
    words,
)
from tests.support import get_test_data_dir, collect_sorted_rows, table

METRIC_COLUMNS = ("doc_id", *BASE_COUNTS, "base_failed")


def reference_quality_metrics(doc_id, text):
    tokens = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(tokens[i : i + 5]) for i in range(len(tokens) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    failed = len(tokens) < 10 or 100 * len(repeated_positions) > 20 * len(tokens)
    n_duplicates = len(lines) - len(set(lines))
    word_chars = sum(map(len, tokens))
    return (
        doc_id,
        len(tokens),
        word_chars,
        n_symbols,
        n_duplicates,
        len(repeated_positions),
        failed,
    )


def test_edge_case_metrics_match_reference_and_only_base_rules_apply_without_labels(
    spark,
):
    rng = random.Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(rng, 9),
        generate_text(rng, 10),
        generate_text(rng, 40_000) + " x" * 9,
        "x " * 40_000,
    ]
    texts += [f"a b c d e {generate_text(rng, n)} a b c d e" for n in (39, 40)]
    texts += [
        "a a a a a",
        "a a a a a a",
        "l\nl\n l\nl\r\n\n\n \n \nl",
        "#*$%&|<> @^ 😀#",
    ]
    texts += ["".join(rng.choices("ab  \n#", k=rng.randrange(400))) for _ in range(40)]
    rows = [*enumerate(texts), (6, texts[6]), (None, texts[6])]
    result_df = evaluate_quality(
        make_corpus_df(spark, "documents", rows), make_corpus_df(spark, "labels", [])
    )
    expected = sort_rows(
        (*row, not row[-1]) for row in (reference_quality_metrics(*row) for row in rows)
    )
    assert collect_sorted_rows(result_df, *METRIC_COLUMNS, "kept") == expected
    assert_no_python_udfs(result_df)


def test_drops_low_quality_docs_only_in_strata_with_enough_labels(spark):
    rng = random.Random(1)
    docs = []
    labels = [(None, 0), (0, None), (1, 0), (1, 1)]
    low_quality_ids = set()
    for doc_id, lang in enumerate(["xx"] * 300 + [None] * 300 + ["rare"] * 30):
        tokens, is_low_quality = words(rng, 40), doc_id % 5 == 4
        if is_low_quality:
            tokens = [token.upper() if doc_id % 2 else f"{token}$$" for token in tokens]
            low_quality_ids.add(doc_id)
        docs.append((doc_id, " ".join(tokens), lang))
        labels += [(doc_id, int(not is_low_quality))] * (doc_id % 3 > 0)
    docs = make_corpus_df(spark, "documents", docs)
    filtered_df = drop_low_quality(
        docs, make_corpus_df(spark, "labels", labels), risk=RiskBound(0.08)
    )
    assert filtered_df.columns == docs.columns
    expected = [
        (doc_id,)
        for doc_id in range(630)
        if doc_id not in low_quality_ids or doc_id >= 600
    ]
    assert collect_sorted_rows(filtered_df, "doc_id") == expected


def test_binomial_log_cdf_matches_exact_value(spark):
    cases = [
        (0, 1),
        (1, 1),
        (0, 90),
        (3, 90),
        (90, 90),
        (40, 3000),
        (150, 3000),
        (2, 100_000),
    ]
    log_cdf = binomial_log_cdf(F.col("k"), F.col("n"), 0.05)
    for k, n, actual in collect_sorted_rows(
        table(spark, "k bigint, n bigint", cases).withColumn("tail", log_cdf)
    ):
        exact = Fraction(
            sum(math.comb(n, i) * 19 ** (n - i) for i in range(k + 1)), 20**n
        )
        assert actual == pytest.approx(
            math.log(exact.numerator) - math.log(exact.denominator), abs=1e-8
        )


def test_thresholds_meet_risk_bound_across_many_strata(spark):
    # A fraction exp(-2.6 m) of these good documents exceeds threshold m: 7.4% at 1 and 5.7% at 1.1.
    severities = np.random.default_rng(0).exponential(1 / 2.6, 200 * 600)
    good_docs = pa.table(
        {"stratum": np.arange(len(severities)) % 200, "severity": severities}
    )
    thresholds = [
        threshold
        for _, threshold in collect_sorted_rows(
            calibrate_thresholds(
                spark.createDataFrame(good_docs), RiskBound(0.05, 0.95)
            )
        )
    ]
    assert len(thresholds) == 200
    assert all(math.exp(-2.6 * threshold) <= 0.05 for threshold in thresholds)
    assert np.median(thresholds) <= 2


@pytest.mark.parametrize(
    ("sizes", "certified"),
    [([58], 0), ([59], 1), ([72, 71], 1), ([72, 72], 2), ([71, 71], 0)],
)
def test_multiple_testing_correction_excludes_undersized_strata(
    spark, sizes, certified
):
    # 0.95 ** n falls below 0.05 at n = 59, and below half of that at n = 72.
    strata = np.repeat(np.arange(len(sizes) + 500), sizes + [2] * 500)
    good_docs = pa.table({"stratum": strata, "severity": np.zeros(len(strata))})
    thresholds_df = calibrate_thresholds(
        spark.createDataFrame(good_docs), RiskBound(0.05, 0.95)
    )
    assert collect_sorted_rows(thresholds_df) == [
        (stratum, 1.0) for stratum in range(certified)
    ]


def test_empty_input(spark):
    assert (
        drop_low_quality(
            make_corpus_df(spark, "documents", []),
            make_corpus_df(spark, "labels", [(1, 1)]),
        ).count()
        == 0
    )


def test_assess_document_quality_on_sample_corpus(spark):
    data_dir = get_test_data_dir("sf0.01")
    result = collect_sorted_rows(
        jobs.assess_document_quality(spark, data_dir),
        *METRIC_COLUMNS,
        "kept",
        "max_severity",
    )
    documents = run_corpus_sql("SELECT doc_id, text FROM documents", data_dir)
    assert [row[:-2] for row in result] == [
        reference_quality_metrics(*row) for row in documents
    ]
    labels = dict(run_corpus_sql("SELECT doc_id, quality FROM labels", data_dir))
    labeled_predictions = [
        (labels[row[0]], row[-2])
        for row in result
        if row[0] in labels and row[-1] and not row[-3]
    ]
    assert (
        np.mean([label == predicted for label, predicted in labeled_predictions]) > 0.97
    )

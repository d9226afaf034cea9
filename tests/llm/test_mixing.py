"""Tests for source mixing: target allocation, scheduling and output blocks."""

import random
from collections import Counter

import numpy as np
import pytest

from ebbcast.llm import jobs
from ebbcast.llm.mix_schedule import sample_slot_counts, permute
from ebbcast.llm.mixing import Mixture, MixConfig, allocate_by_weight
from tests.llm.corpus import make_corpus_df, split, run_corpus_sql
from tests.support import (
    get_test_data_dir,
    collect_executed_operators,
    collect_sorted_rows,
)

RECIPE = MixConfig((5, 2, 1), volume=1.2, block_words=8, shard_blocks=20)


def make_traceable_corpus():
    """Build rows whose words encode their doc ID and position, so mixed output can be traced."""
    rng = random.Random(0)
    sources = ["b"] * 60 + ["B"] * 5 + ["é"] * 40 + [None] * 40
    sizes = [rng.randrange(40) for _ in sources[1:]] + [2000]
    return [
        (doc_id, "\n ".join(f"{doc_id}:{i}" for i in range(size)), "xx", source)
        for doc_id, (source, size) in enumerate(zip(sources, sizes))
    ]


@pytest.fixture(scope="module")
def mixture(spark):
    return Mixture(make_corpus_df(spark, "documents", make_traceable_corpus()), RECIPE)


def test_allocation_redistributes_excess_within_caps():
    assert allocate_by_weight(80, [5, 2, 1], [100, 100, 100]) == [50, 20, 10]
    assert allocate_by_weight(80, [5, 2, 1], [20, 30, 100]) == [20, 30, 30]
    assert allocate_by_weight(80, [5, 0, 1], [0, 30, 10]) == [0, 0, 10]
    assert allocate_by_weight(0, [], []) == []


@pytest.mark.parametrize("size", [1, 2, 3, 4, 17, 1024, 5000])
def test_permutations_are_bijective_and_differ_by_key(size):
    perm_a, perm_b = (
        permute(np.arange(size), np.full(size, size), np.full(size, key, np.uint64))
        for key in (7, 900)
    )
    assert sorted(perm_a) == sorted(perm_b) == list(range(size))
    assert (
        size < 1000
        or max(
            np.mean(perm_a == perm_b), abs(np.corrcoef(perm_a, np.arange(size))[0, 1])
        )
        < 0.1
    )


def test_slot_counts_are_multinomial_and_capped_by_remaining_blocks():
    rng = np.random.default_rng(0)
    draws = np.array(
        [sample_slot_counts(rng, 100, np.array([3000, 7000, 0])) for _ in range(3000)]
    )
    assert draws.mean(axis=0) == pytest.approx([30, 70, 0], abs=0.4)
    assert draws[:, 0].var() == pytest.approx(21, rel=0.1)
    assert sample_slot_counts(rng, 10, np.array([1, 9])).tolist() == [1, 9]


def test_blocks_documents_and_usage_are_consistent(mixture):
    blocks = mixture.blocks().collect()
    word_counts = Counter(word for block in blocks for word in block.text.split(" "))
    assert max(word_counts.values()) == 2
    assert word_counts == Counter(
        word
        for (text,) in collect_sorted_rows(mixture.documents(), "text")
        for word in split(text)
    )

    words_per_doc = Counter(int(word.split(":")[0]) for word in word_counts.elements())
    usage = mixture.usage().collect()
    assert all(row.taken == words_per_doc[row.doc_id] for row in usage)
    for source, target in {(row.source, row.target) for row in usage}:
        source_blocks = [block for block in blocks if block.source == source]
        assert (
            abs(sum(row.taken for row in usage if row.source == source) - target) <= 16
        )
        assert (
            len({block.text for block in source_blocks if len(split(block.text)) != 8})
            <= 1
        )

    shard_sizes = Counter(block.shard for block in blocks)
    slots = {
        (shard, position)
        for shard, size in shard_sizes.items()
        for position in range(size)
    }
    assert {(block.shard, block.position) for block in blocks} == slots
    assert max(shard_sizes.values()) <= 21


def test_schedule_is_not_broadcast(mixture):
    joins = [
        op
        for op in collect_executed_operators(mixture.usage())
        if "Join" in op and "block#" in op
    ]
    assert joins and not any("Broadcast" in join for join in joins)


def test_mixture_is_deterministic_across_partitionings(spark, configure, mixture):
    expected = collect_sorted_rows(mixture.usage())
    configure("spark.sql.shuffle.partitions", 9)
    docs_df = make_corpus_df(
        spark, "documents", make_traceable_corpus()[::-1], n_partitions=1
    )
    assert collect_sorted_rows(Mixture(docs_df, RECIPE).usage()) == expected


def test_edge_case_rows_count_as_separate_documents(spark):
    rows = [
        (1, " a b ", "xx", "s"),
        (1, " a b ", "xx", "s"),
        (1, "c", None, "s"),
        (None, "d", None, "s"),
    ]
    docs_df = make_corpus_df(
        spark,
        "documents",
        [*rows, (2, None, "xx", "s"), (3, "", "xx", "e"), (4, "x", "xx", "n")],
    )
    mixture = Mixture(docs_df, MixConfig({"s": 1, "e": 1}, volume=9))
    assert collect_sorted_rows(
        mixture.usage(), "doc_id", "size", "target", "taken"
    ) == [
        *[(None, 1, 12, 2), (1, 1, 12, 2), (1, 2, 12, 4), (1, 2, 12, 4)],
        *[(2, 0, 12, 0), (3, 0, 0, 0), (4, 1, 0, 0)],
    ]
    assert mixture.documents().columns == docs_df.columns
    mixed_rows = collect_sorted_rows(
        mixture.documents(), "doc_id", "text", "lang", "source"
    )
    assert Counter(mixed_rows) == Counter(rows * 2)


def test_empty_input(spark):
    mixture = Mixture(make_corpus_df(spark, "documents", []), RECIPE)
    assert (
        mixture.usage().count()
        == mixture.blocks().count()
        == mixture.documents().count()
        == 0
    )


def test_mix_sources_on_sample_corpus(spark):
    data_dir = get_test_data_dir("sf0.001")
    documents = run_corpus_sql("SELECT doc_id, source, text FROM documents", data_dir)
    sizes = Counter()
    for _, source, text in documents:
        sizes[source] += len(split(text))
    sources = sorted(sizes)
    weights = ([5, 2, 1] * len(sources))[: len(sources)]
    caps = [2 * sizes[name] for name in sources]
    targets = dict(zip(sources, allocate_by_weight(1.5 * sizes.total(), weights, caps)))

    result = collect_sorted_rows(jobs.mix_sources(spark, data_dir))
    sampled_words = Counter()
    for row, (doc_id, source, text) in zip(result, documents, strict=True):
        assert row[:4] == (doc_id, len(split(text)), sizes[source], targets[source])
        assert row[4] <= 2 * row[1]
        sampled_words[source] += row[4]
    assert all(abs(sampled_words[name] - targets[name]) <= 256 for name in sources)

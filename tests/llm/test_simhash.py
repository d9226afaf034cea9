"""Tests for SimHash, the trie self-join and connected components against brute-force references."""

import random
from itertools import combinations

import pytest
import xxhash

from ebbcast.llm import jobs
from ebbcast.llm.components import connected_components
from ebbcast.llm.hamming_trie import find_hamming_links
from ebbcast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from ebbcast.llm.tables import read_corpus
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_corpus_df,
    sort_rows,
    generate_text,
    run_corpus_sql,
    words,
)
from tests.support import (
    get_test_data_dir,
    collect_executed_operators,
    collect_sorted_rows,
    table,
)


def fingerprint(text):
    tokens = (text or "").encode().lower().split()
    shingles = (
        [tokens[i : i + 4] for i in range(max(len(tokens) - 3, 1))] if tokens else []
    )
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def find_near_duplicate_clusters(fingerprints, max_distance):
    pairs = combinations(set(fingerprints), 2)
    return find_connected_components(
        fingerprints,
        ((a, b) for a, b in pairs if ((a ^ b) % 2**64).bit_count() <= max_distance),
    )


def reference_simhash_dedup(rows):
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text in rows]
    clusters = find_near_duplicate_clusters([value for _, value in fingerprints], 4)
    for doc_id, value in fingerprints:
        ids = [
            other_id
            for other_id, other_value in fingerprints
            if other_value in clusters[value] and other_id is not None
        ]
        yield doc_id, f"{value:016x}", min(ids, default=None)


def clustered_fingerprints(rng, n_walks):
    values = {0, 1, 2**63, 2**64 - 1}
    for _ in range(n_walks):
        walk = [rng.getrandbits(64)]
        for _ in range(12):
            bits_to_flip = rng.sample(range(64), rng.randint(1, 7))
            walk.append(rng.choice(walk) ^ sum(1 << bit for bit in bits_to_flip))
        values.update(walk)
    return values


def assert_links_match_reference(spark, unsigned_values, max_distance, **options):
    values = [value - (value >> 63 << 64) for value in unsigned_values]
    fingerprints_df = table(spark, "fingerprint bigint", [(value,) for value in values])
    links = collect_sorted_rows(
        find_hamming_links(fingerprints_df, max_distance, **options)
    )
    assert find_connected_components(values, links) == find_near_duplicate_clusters(
        values, max_distance
    )
    return links


@pytest.mark.parametrize("distance", [0, 4, 6])
def test_trie_join_clusters_match_brute_force(spark, configure, distance):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 50)
    assert_links_match_reference(
        spark, clustered_fingerprints(random.Random(distance), 60), distance
    )


def test_skewed_node_pairs_are_split_without_losing_links(spark):
    rng = random.Random(5)
    # These values share only their first block, so they all map to a single node of one trie.
    values = {value >> 12 for value in clustered_fingerprints(rng, 14)}
    assert_links_match_reference(spark, values, 4, task_leaves=20)


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs(spark):
    links = assert_links_match_reference(
        spark, {value << 20 for value in range(1024)}, 4
    )
    assert len(links) < 5 * 1024


def test_connected_components_on_chain_and_star_graphs(spark):
    chain = random.Random(2).sample(range(100, 200), 40)
    edges = [
        *zip(chain, chain[1:]),
        *((5, leaf) for leaf in range(-9, 60)),
        (7, 5),
        (999, 999),
    ]
    components = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    expected = [
        (node, min(components[node]))
        for node in sorted(components)
        if node != min(components[node])
    ]
    assert (
        collect_sorted_rows(
            connected_components(table(spark, "a bigint, b bigint", edges))
        )
        == expected
    )


def test_groups_and_drops_near_duplicates_with_edge_case_rows(spark):
    rng = random.Random(3)
    original = words(rng, 700)
    variants = [original[:i] + ["edit"] + original[i:] for i in range(0, 700, 70)]
    texts = [
        *map(" ".join, variants),
        "\t".join(original).upper(),
        generate_text(rng, 20_000),
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts + ["a b", "A  b", "Ä b", "a b c d e"])]
    rows += [rows[0], (None, "a b"), (None, "nameless"), (1, "the same id again")]
    docs_df = make_corpus_df(spark, "documents", rows)
    expected = sort_rows(reference_simhash_dedup(rows))
    assert collect_sorted_rows(near_duplicate_groups(docs_df)) == expected
    assert sum(row[2] == 0 for row in expected) > 8

    deduped_df = drop_near_duplicates(docs_df)
    clusters = find_near_duplicate_clusters([int(row[1], 16) for row in expected], 4)
    assert deduped_df.columns == docs_df.columns
    actual = [
        (doc_id, min(clusters[fingerprint(text)]))
        for doc_id, text in collect_sorted_rows(deduped_df, "doc_id", "text")
    ]
    assert sort_rows(actual) == sort_rows(
        {(row[2], min(clusters[int(row[1], 16)])) for row in expected}
    )


def test_drop_near_duplicates_shuffles_texts_once(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    deduped_df = drop_near_duplicates(
        read_corpus(spark, get_test_data_dir("sf0.001"), "documents")
    )
    shuffles = [
        op for op in collect_executed_operators(deduped_df) if op.startswith("Exchange")
    ]
    # One shuffle for the texts and one for the keys of the retained rows.
    assert sum("key#" in op for op in shuffles) == 2, shuffles


def test_empty_input(spark):
    assert near_duplicate_groups(make_corpus_df(spark, "documents", [])).count() == 0


def test_find_near_duplicates_on_sample_corpus(spark):
    data_dir = get_test_data_dir("sf0.001")
    expected = reference_simhash_dedup(
        run_corpus_sql("SELECT doc_id, text FROM documents", data_dir)
    )
    assert collect_sorted_rows(jobs.find_near_duplicates(spark, data_dir)) == sort_rows(
        expected
    )

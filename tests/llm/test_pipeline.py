"""End-to-end tests for the corpus pipeline stages."""

import os
import random
from collections import Counter

from tokenizers import Tokenizer

import corpus_pipeline
from ebbcast.llm import settings
from ebbcast.sources.stored import read_published
from tests.llm.corpus import EDGE_CASE_TEXTS, make_corpus_df, generate_text
from tests.support import collect_sorted_rows


def write_corpus_dir(spark, data_dir, documents):
    make_corpus_df(spark, "documents", documents).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_corpus_df(spark, "labels", []).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


def test_pipeline_applies_every_stage(spark, tmp_path):
    rng = random.Random(0)
    clean = [generate_text(rng, size) for size in (20_000, *[300] * 9)]
    texts = [
        *clean,
        clean[1],
        clean[0] + " more",
        clean[2].replace(" ", "\n"),
        "spam " * 99,
        *EDGE_CASE_TEXTS,
    ]
    rows = [
        (doc_id, text, "xx", "ab"[doc_id % 2], None)
        for doc_id, text in enumerate(texts)
    ]
    rows += [rows[3], (None, generate_text(rng, 50), None, None, None)]
    result_df = corpus_pipeline.run(
        spark, write_corpus_dir(spark, tmp_path, rows), output_dir=f"{tmp_path}/out"
    )

    *stage_dfs, _ = (
        read_published(spark, f"{tmp_path}/out/{name}")
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        for df in stage_dfs
    )
    filtered_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        [row[0] for row in collect_sorted_rows(df, "doc_id")] for df in stage_dfs
    )
    assert filtered_ids == [None, 0, 1, 2, 3, *range(3, 13)]
    assert exact_dedup_ids == [None, 0, *range(2, 13)]
    assert near_dedup_ids == [None, 0, *range(2, 11)]
    assert (
        set(mixed_ids) == set(near_dedup_ids) and max(Counter(mixed_ids).values()) == 2
    )

    texts = collect_sorted_rows(stage_dfs[-1], "text", "n_chars")
    assert all(len(text) == n_chars for text, n_chars in texts)
    assert abs(sum(len(text.split()) for text, _ in texts) - 1.5 * 22_750) < 256
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], settings.TOKENIZER_FILE)
    )
    assert collect_sorted_rows(result_df, "ids") == sorted(
        (tokenizer.encode(text).ids,) for text, _ in texts
    )


def test_stages_handle_empty_input_with_conflicting_columns(spark, tmp_path):
    data_dir = write_corpus_dir(spark, tmp_path, [])
    docs_df = make_corpus_df(spark, "documents", [])
    *stage_dfs, final_df = (
        stage(spark, docs_df, data_dir) for _, stage in corpus_pipeline.STAGES
    )
    assert all(df.columns == docs_df.columns for df in stage_dfs)
    assert not any(df.count() for df in (*stage_dfs, final_df))

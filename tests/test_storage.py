"""Tests for atomic writes to stored tables and for shared working directory resolution."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from ebbcast.sources.commits import CommitLog
from ebbcast.sources.stored import (
    SHARDS_CONF_KEY,
    AppendTable,
    KeyedTable,
    publish,
    read_published,
)
from ebbcast.sources.workspace import resolve_output_dir, ensure_shared_dir
from tests.support import day, collect_executed_operators, collect_sorted_rows, table

KEY_VALUE_SCHEMA = "key bigint, value string"


def test_publish_replaces_result_without_deleting_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    first_df = publish(spark.range(2), str(tmp_path))
    publish(spark.range(1), str(tmp_path))
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [(0,)]
    assert first_df.count() == 2
    assert (tmp_path / "notes.txt").exists()


def test_failed_write_preserves_previous_result(spark, tmp_path):
    publish(spark.range(1), str(tmp_path))
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        publish(failing_df, str(tmp_path))
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [(0,)]


def test_write_is_rejected_after_concurrent_commit(spark, tmp_path):
    with pytest.raises(RuntimeError, match="Another job"):
        with CommitLog(spark, str(tmp_path)).commit() as path:
            spark.range(5).write.parquet(path)
            publish(spark.range(1), str(tmp_path))
    assert collect_sorted_rows(read_published(spark, str(tmp_path))) == [(0,)]


def test_only_one_writer_commits_when_both_pass_conflict_check(
    spark, tmp_path, monkeypatch
):
    stale_log = CommitLog(spark, str(tmp_path))
    monkeypatch.setattr(stale_log, "history", list)
    publish(spark.range(1), str(tmp_path))
    with pytest.raises(RuntimeError, match="Another job"), stale_log.commit() as path:
        spark.range(5).write.parquet(path)
    assert len(CommitLog(spark, str(tmp_path)).history()) == 1


def test_reading_unpublished_path_raises_file_not_found(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing has been stored"):
        read_published(spark, str(tmp_path))


@pytest.mark.parametrize("merge_after", [2, 3])
def test_append_table_reads_all_batches_or_single_batch(spark, tmp_path, merge_after):
    append_table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, merge_after)
    assert append_table.read().isEmpty()
    for value in "ab":
        append_table.append(table(spark, KEY_VALUE_SCHEMA, [(1, value)]))
    assert collect_sorted_rows(append_table.read()) == [(1, "a"), (1, "b")]
    assert collect_sorted_rows(append_table.batch(2)) == [(1, "b")]


def test_upsert_keeps_latest_row_per_key_before_and_after_compaction(spark, tmp_path):
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_after=2
    )
    batches = [
        {1: "z", 2: "z"},
        {2: "y", 3: "y"},
        {2: None},
        {1: "w"},
        {3: "v", 4: "v"},
    ]
    expected = {}
    for version, batch in enumerate(batches, 1):
        keyed_table.upsert(table(spark, KEY_VALUE_SCHEMA, list(batch.items())))
        expected |= batch
        assert collect_sorted_rows(keyed_table.read()) == sorted(expected.items())
        assert keyed_table.version() == version
    assert list(tmp_path.glob("*-merged-*"))


def test_small_batch_touches_one_partition_and_old_versions_expire(spark, tmp_path):
    schema = "key bigint, day date, value bigint"
    keys = ["key", "day"]
    initial_rows = [
        (key, day_offset, 0) for key in range(40) for day_offset in (0, -400)
    ]
    KeyedTable(spark, str(tmp_path), schema, keys).replace(
        table(spark, schema, initial_rows)
    )
    (base_dir,) = tmp_path.glob("*-full-*")

    keyed_table = KeyedTable(spark, str(tmp_path), schema, keys, merge_after=4)
    for batch_number in range(1, 22):
        batch_df = table(spark, schema, [(7, 0, batch_number)])
        (scanned_partition,) = {
            Path(file).parent.name for file in keyed_table.lookup(batch_df).inputFiles()
        }
        keyed_table.upsert(batch_df)
        assert {
            part.name for part in tmp_path.glob("*/part=*") if part.parent != base_dir
        } == {scanned_partition}

    assert collect_sorted_rows(keyed_table.lookup(batch_df)) == [(7, day(0), 21)]
    assert collect_sorted_rows(keyed_table.lookup(batch_df.select("key"))) == [
        (7, day(-400), 0),
        (7, day(0), 21),
    ]
    assert (keyed_table.read().count(), keyed_table.version()) == (80, 1 + 21)
    assert (
        len(list(tmp_path.glob("0*"))) == len(list(tmp_path.glob("_commits/0*"))) <= 8
    )
    # Superseded partitions written by another run are reported as unused but never deleted.
    assert len(list(base_dir.glob("part=*"))) == 16
    assert f"{base_dir}/{scanned_partition}" in keyed_table.unused_folders()


def test_version_expiry_does_not_restore_replaced_rows(spark, tmp_path):
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).replace(
        table(spark, KEY_VALUE_SCHEMA, [(1, "old")])
    )
    keyed_table = KeyedTable(
        spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"], merge_after=1
    )
    keyed_table.replace(table(spark, KEY_VALUE_SCHEMA, [(2, "a")]))
    for value in "bc":
        keyed_table.upsert(table(spark, KEY_VALUE_SCHEMA, [(2, value)]))
    assert collect_sorted_rows(keyed_table.read()) == [(2, "c")]


def test_shard_count_is_fixed_at_table_creation(spark, tmp_path, configure):
    df = table(spark, KEY_VALUE_SCHEMA, [(key, "x") for key in range(9)])
    configure(SHARDS_CONF_KEY, 3)
    KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).replace(df)
    configure(SHARDS_CONF_KEY, 5)
    assert (
        KeyedTable(spark, str(tmp_path), KEY_VALUE_SCHEMA, ["key"]).lookup(df).count()
        == 9
    )


def test_lookup_of_old_and_new_ids_scans_only_matching_id_range(spark, tmp_path):
    append_table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    for start_key in range(0, 500, 100):
        append_table.append(
            table(
                spark,
                KEY_VALUE_SCHEMA,
                [(key, "x") for key in range(start_key, start_key + 100)],
            ).coalesce(1)
        )
    matched_df = append_table.near(
        table(spark, KEY_VALUE_SCHEMA, [(3, "x"), (500, "x"), (501, "x")])
    )
    (scan,) = [
        op for op in collect_executed_operators(matched_df) if op.startswith("FileScan")
    ]
    assert scan.endswith("rows=100") and collect_sorted_rows(matched_df) == [(3, "x")]


def test_default_output_dir_is_unique_and_under_shared_dir(spark):
    first_dir, second_dir = (
        resolve_output_dir(spark, None, "result") for _ in range(2)
    )
    assert first_dir != second_dir
    assert first_dir.startswith(spark.conf.get("spark.checkpoint.dir"))


def stub_session_without_shared_dir(master, checkpoint_dirs):
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf={})


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_configured_shared_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(stub_session_without_shared_dir(master, []))


def test_local_mode_falls_back_to_temp_dir():
    checkpoint_dirs = []
    assert [
        ensure_shared_dir(stub_session_without_shared_dir("local[*]", checkpoint_dirs))
    ] == checkpoint_dirs

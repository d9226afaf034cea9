"""Parquet tables that jobs write and read back. Each change is one atomic commit."""

from __future__ import annotations

import operator
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import cached_property, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructType

from ebbcast.operators.joins import broadcast_if_small
from ebbcast.sources.commits import DELTA, FULL, MERGED, CommitLog
from ebbcast.sources.tables import Ledger, create_local_dataframe

# Number of delta commits that accumulate before compaction into one folder. Upserts add
# merge-on-read work to every read, while appends only add folders to scan.
UPSERTS_PER_COMPACTION = 16
APPENDS_PER_COMPACTION = 64

# Number of hash shards for a new keyed table. An existing table keeps its shard count.
SHARDS_CONF_KEY = "spark.ebbcast.tableShards"
DEFAULT_SHARDS = 8

# Maximum number of id range predicates in one scan of an append-only table.
_ID_RANGES = 64


def publish(df: DataFrame, root: str, *partition_by: str) -> DataFrame:
    """Write a result to ``root``, replacing any earlier one, and return it as read back."""
    spark = df.sparkSession
    with CommitLog(spark, root).commit() as path:
        df.write.partitionBy(*partition_by).parquet(path)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)


def publish_ledger(ledger: Ledger, data_dir: str) -> Ledger:
    """Write a ledger as an input data folder for the jobs, and return it as read back."""
    return Ledger(
        publish(ledger.accounts, f"{data_dir}/bank_accounts.parquet"),
        publish(ledger.transactions, f"{data_dir}/bank_transactions.parquet"),
    )


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """Read the latest result published at ``root``."""
    return spark.read.parquet(CommitLog(spark, root).latest_path())


class _VersionedTable:
    """Base class for versioned tables that are updated in batches.

    Folders superseded by compaction are deleted ``merge_after`` versions later, so that in-flight
    readers can finish. This applies only to folders written by the same instance; older ones stay.
    """

    def __init__(
        self, spark: SparkSession, root: str, schema: str, merge_after: int
    ) -> None:
        self._spark = spark
        self._schema = StructType.fromDDL(schema)
        self._log = CommitLog(spark, root)
        self._merge_after = merge_after
        self._superseded: list[tuple[int, list[str]]] = []

    def version(self) -> int:
        """Return the number of committed changes, or 0 if the table has never been written."""
        return self._log.version()

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self._spark, [], self._schema.toDDL())
        return self._spark.read.schema(self._schema).parquet(
            *folders, recursiveFileLookup=True
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        return df.to(self._schema)

    def _retire(self, folders: Iterable[str]) -> None:
        """Record superseded folders, and expire those recorded a compaction interval ago."""
        version = self.version()
        self._superseded.append((version, list(folders)))
        while self._superseded[0][0] <= version - self._merge_after:
            self._log.expire(self._superseded.pop(0)[1])


class AppendTable(_VersionedTable):
    """An append-only table written in numbered batches. Its first column is an id."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        merge_after: int = APPENDS_PER_COMPACTION,
    ) -> None:
        super().__init__(spark, root, schema, merge_after)
        self._id = self._schema.names[0]

    def _folders(self) -> tuple[list[str], list[str]]:
        """Return the compacted folders, and the delta folders written since the last compaction."""
        compacted, deltas = [], []
        for commit in self._log.history():
            if commit.kind == MERGED:
                compacted, deltas = [*compacted, commit.path], []
            else:
                deltas.append(commit.path)
        return compacted, deltas

    def append(self, df: DataFrame) -> None:
        """Append the rows as the next batch. Each batch is later compacted once, sorted by id."""
        with self._log.commit(DELTA) as path:
            self._conformed(df).sortWithinPartitions(self._id).write.parquet(path)
        _, deltas = self._folders()
        should_compact = len(deltas) >= self._merge_after
        if should_compact:
            with self._log.commit(MERGED, is_change=False) as path:
                self._scan(deltas).orderBy(self._id).write.parquet(path)
        self._retire(deltas if should_compact else [])

    def read(self) -> DataFrame:
        """Read all rows."""
        compacted, deltas = self._folders()
        return self._scan(compacted + deltas)

    def near(self, df: DataFrame) -> DataFrame:
        """Read the stored rows in the id ranges covered by ``df``. The scan skips the gaps."""
        id_col = F.col(self._id)
        min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
        if min_id is None:
            return self._scan([])
        bucket = F.width_bucket(
            id_col, F.lit(float(min_id)), F.lit(float(max_id)), _ID_RANGES - 1
        )
        ranges = df.groupBy(bucket).agg(F.min(id_col), F.max(id_col)).collect()
        predicates = (id_col.between(lower, upper) for _, lower, upper in ranges)
        return self.read().filter(reduce(operator.or_, predicates))

    def batch(self, batch_number: int) -> DataFrame:
        """Read one recent batch by its 1-based number."""
        for commit in self._log.history():
            if (commit.version, commit.kind) == (batch_number, DELTA):
                return self._scan([commit.path])
        raise FileNotFoundError(
            f"Batch {batch_number} is no longer kept apart under {self._log.root}."
        )


class KeyedTable(_VersionedTable):
    """A table with one row per non-null key, where an upsert writes only the affected partitions.

    Rows are partitioned by the half-year of a date in the key, if it has one, and by a hash of the
    rest of the key. Each partition is read and compacted independently.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: str,
        keys: Sequence[str],
        merge_after: int = UPSERTS_PER_COMPACTION,
    ) -> None:
        super().__init__(spark, root, schema, merge_after)
        self.keys = list(keys)

    @cached_property
    def _n_shards(self) -> int:
        shard_counts = (name.split("_")[0].split("of")[1] for name in self._folders())
        return int(
            next(
                shard_counts, self._spark.conf.get(SHARDS_CONF_KEY, str(DEFAULT_SHARDS))
            )
        )

    def _partition(self, keys: Sequence[str]) -> Column:
        """Build a partition name such as ``3of8_2024h1``, or ``3of8`` if no key is a date."""
        types = {key: self._schema[key].dataType for key in keys}
        date_keys = [key for key in keys if types[key] == DateType()]
        hash_cols = (
            F.col(key).cast(types[key]) for key in keys if key not in date_keys
        )
        shard = F.pmod(F.xxhash64(*hash_cols), F.lit(self._n_shards))
        half_years = (
            F.concat_ws("h", F.year(key), F.ceil(F.quarter(key) / 2))
            for key in date_keys
        )
        return F.concat_ws(
            "_", F.concat(shard, F.lit(f"of{self._n_shards}")), *half_years
        )

    def _folders(self) -> dict[str, list[str]]:
        """Return the folders that make up each partition, oldest first."""
        partitions_by_commit = defaultdict(list)
        folders = defaultdict(list)
        commits = self._log.current()
        for path, name in self._log.partitions():
            partitions_by_commit[path].append(name)
        for commit in commits:
            for name in partitions_by_commit[commit.path]:
                previous = folders[name] if commit.kind == DELTA else []
                folders[name] = [*previous, f"{commit.path}/part={name}"]
        return folders

    def _write(self, df: DataFrame, kind: str, *, is_change: bool = True) -> None:
        # Rebalancing gives a small partition one file, and still spreads a large one over tasks.
        with_partition = self._conformed(df).withColumn(
            "part", self._partition(self.keys)
        )
        sorted_df = with_partition.hint("rebalance", "part").sortWithinPartitions(
            "part", *self.keys
        )
        with self._log.commit(kind, is_change=is_change) as path:
            sorted_df.write.partitionBy("part").parquet(path)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the whole table with ``df``."""
        self._write(df, FULL)

    def rewrite(self, df: DataFrame) -> None:
        """Rewrite the current version as one full commit, without incrementing the version."""
        self._write(df, FULL, is_change=False)

    def upsert(self, df: DataFrame) -> None:
        """Insert or replace rows by key. ``df`` must have one row per key."""
        self._write(df, DELTA)
        to_compact = [
            paths
            for paths in self._folders().values()
            if len(paths) > self._merge_after
        ]
        if to_compact:
            self._write(self._resolved(to_compact), MERGED, is_change=False)
        self._retire(self.unused_folders() if to_compact else [])

    def unused_folders(self) -> list[str]:
        """List the unreferenced commit and partition folders, for a retention job to delete."""
        in_use = {folder for folders in self._folders().values() for folder in folders}
        current = self._log.current()
        # Keep even if empty: the first commit supersedes earlier ones; the last gives the version.
        needed = {commit.path for commit in current[:1] + current[-1:]}
        needed |= {folder.rpartition("/")[0] for folder in in_use}
        partition_paths = (
            f"{path}/part={name}"
            for path, name in self._log.partitions()
            if path in needed
        )
        unused_commits = (
            commit.path for commit in self._log.history() if commit.path not in needed
        )
        return [
            *unused_commits,
            *(path for path in partition_paths if path not in in_use),
        ]

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._resolved(list(self._folders().values()))

    def lookup(self, keys_df: DataFrame) -> DataFrame:
        """Read the latest rows matching the keys, or just the ids, in ``keys_df``.

        ``keys_df`` is evaluated twice. Only matching partitions are scanned, and unless there are
        too many keys to broadcast, only matching rows are shuffled.
        """
        join_keys = [key for key in self.keys if key in keys_df.columns]
        key_counts = dict(keys_df.groupBy(self._partition(join_keys)).count().collect())
        partitions = [
            folders
            for name, folders in self._folders().items()
            if name in key_counts or name.split("_")[0] in key_counts
        ]
        lookup_keys = broadcast_if_small(
            keys_df.select(*join_keys), sum(key_counts.values())
        )
        scanned = self._scan([folder for folders in partitions for folder in folders])
        if all(len(folders) == 1 for folders in partitions):
            return scanned.join(lookup_keys, join_keys, "left_semi")
        return self._newest(
            _with_commit_version(scanned).join(lookup_keys, join_keys, "left_semi")
        )

    def _resolved(self, partitions: Sequence[Sequence[str]]) -> DataFrame:
        base = self._scan([folders[0] for folders in partitions])
        delta_folders = [folder for folders in partitions for folder in folders[1:]]
        if not delta_folders:
            return base
        changes = self._scan(delta_folders)
        changed_keys = broadcast_if_small(changes.select(*self.keys), changes.count())
        unchanged = base.join(changed_keys, self.keys, "left_anti")
        return unchanged.unionByName(self._newest(_with_commit_version(changes)))

    def _newest(self, df: DataFrame) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*self.keys).orderBy(F.desc("written_in"))
        )
        return (
            df.withColumn("age", row_number).filter("age = 1").drop("age", "written_in")
        )


def _with_commit_version(df: DataFrame) -> DataFrame:
    """Add ``written_in``, which sorts by commit: folder names start with a zero-padded version."""
    commit_version = F.substring_index(
        F.substring_index("_metadata.file_path", "/", -3), "-", 2
    )
    return df.withColumn("written_in", commit_version)

"""Partitioned Parquet tables that are updated incrementally, batch by batch.

The tables are plain Parquet directories that any reader can open. A batch is either merged into the affected
partitions or appended to them, and replaying a batch is idempotent. Each table supports one writer at a time.
"""

import json
from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from stewardlens.sources import files
from stewardlens.sources.relations import to_ddl
from stewardlens.sources.scratch import temporary

KEY_BUCKETS = 16

# An append-only partition is compacted once its file count exceeds size / SMALL_FILE_BYTES by more than SPARE_FILES.
# This keeps the amortized rewrite cost per appended file constant, however large the partition grows.
SPARE_FILES = 24
SMALL_FILE_BYTES = 8 << 20

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]


def hash_bucket(*key: str) -> Column:
    """Return a hash bucket for partitioning a table with no date. A large bucket is still written by many tasks."""
    return F.pmod(F.hash(*key), F.lit(KEY_BUCKETS))


class PartitionedTable:
    """A table partitioned by one non-null date or bucket column. Writes overwrite entire partitions."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: dict[str, str],
        partition: str,
    ):
        self.spark = spark
        self.location = location
        self.columns = columns
        self.partition = partition

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in `df`. The result is bounded by the number of dates or buckets."""
        return [row[0] for row in df.select(self.partition).distinct().collect()]

    def read(self, partitions: Iterable | None = None) -> DataFrame:
        """Read the table. If `partitions` is given, files in other partitions are neither listed nor scanned."""
        if partitions is None:
            paths = [self.location] if files.exists(self.spark, self.location) else []
        else:
            requested_dirs = {f"{self.partition}={value}" for value in partitions}
            existing_dirs = requested_dirs.intersection(
                files.list_names(self.spark, self.location)
            )
            paths = [files.join(self.location, name) for name in sorted(existing_dirs)]
        if not paths:
            null_exprs = (
                f"CAST(NULL AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
            return self.spark.range(0).selectExpr(*null_exprs).limit(0)
        reader = self.spark.read.schema(to_ddl(self.columns)).option(
            "basePath", self.location
        )
        return reader.parquet(*paths).select(*self.columns)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the partitions present in `df`."""
        self._writer(df).option("partitionOverwriteMode", "dynamic").parquet(
            self.location, mode="overwrite"
        )

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a writer, rebalanced so a small partition gets one file and a large one is split across tasks."""
        return (
            self._as_declared(df)
            .hint("rebalance", self.partition)
            .write.partitionBy(self.partition)
        )

    def _as_declared(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            *(
                f"CAST(`{name}` AS {dtype}) AS `{name}`"
                for name, dtype in self.columns.items()
            )
        )


class MergeProgress(NamedTuple):
    """A table's last merged batch ID, if any, and the input position that batch reached."""

    batch_id: int | None = None
    position: str | None = None

    @property
    def next_batch(self) -> int:
        """The next batch ID, starting at 1."""
        return (self.batch_id or 0) + 1


class MergedTable(PartitionedTable):
    """A table that merges each batch into its existing rows exactly once.

    Overwriting partitions is not atomic, and a merge reads the rows it overwrites. The merged partitions are
    therefore staged first and recorded in `_progress/<batch>.staged`. They are then copied into place, and
    `_progress/<batch>.merged` commits the batch. The next writer retries an interrupted copy, so a failure
    at any point neither loses nor double-counts rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: dict[str, str],
        partition: str,
    ):
        super().__init__(spark, location, columns, partition)
        self._progress: MergeProgress | None = None

    def resume(self) -> MergeProgress:
        """Complete any interrupted merge and return the current progress. Only the table's writer may call this."""
        if self._progress is None:
            markers = files.list_names(
                self.spark, files.join(self.location, "_progress")
            )
            merged_ids, staged_ids = (
                {
                    int(name.removesuffix(suffix))
                    for name in markers
                    if name.endswith(suffix)
                }
                for suffix in (".merged", ".staged")
            )
            last_id = max(merged_ids | staged_ids, default=None)
            if last_id in staged_ids - merged_ids:
                self._publish(last_id)
            self._progress = MergeProgress(
                last_id,
                (
                    None
                    if last_id is None
                    else self._read_marker(last_id, "merged")["position"]
                ),
            )
        return self._progress

    def merge(
        self,
        changes_df: DataFrame,
        combine: CombineFn,
        batch_id: int,
        position: str | None = None,
    ) -> None:
        """Overwrite the partitions affected by `changes_df` with `combine(their existing rows, changes_df)`.

        The first batch is written as is. Batch IDs must strictly increase: any other batch is treated as a replay
        and skipped.
        """
        last_id = self.resume().batch_id
        if last_id is not None and batch_id <= last_id:
            return
        if last_id is None:
            self._progress = None
            self.replace(changes_df)
            self._write_marker(batch_id, "merged", position=position)
        else:
            with temporary(changes_df) as batch_df:
                self._rewrite(
                    combine(self.read(self.partitions_of(batch_df)), batch_df),
                    batch_id,
                    position,
                )

    def _rewrite(
        self, df: DataFrame, batch_id: int, position: str | None = None
    ) -> None:
        self._progress = None
        staging = files.WorkFolder(self.spark, self.location, "_staging")
        self._as_declared(df).write.parquet(staging.path)
        self._write_marker(batch_id, "staged", folder=staging.name, position=position)
        self._publish(batch_id)
        staging.remove()
        self._progress = MergeProgress(batch_id, position)

    def _publish(self, batch_id: int) -> None:
        staged_marker = self._read_marker(batch_id, "staged")
        reader = self.spark.read.schema(to_ddl(self.columns))
        self.replace(reader.parquet(files.join(self.location, staged_marker["folder"])))
        self._write_marker(batch_id, "merged", position=staged_marker["position"])

    def _marker(self, batch_id: int, state: str) -> str:
        return files.join(self.location, "_progress", f"{batch_id}.{state}")

    def _read_marker(self, batch_id: int, state: str) -> dict:
        return json.loads(files.read_text(self.spark, self._marker(batch_id, state)))

    def _write_marker(self, batch_id: int, state: str, **content: str | None) -> None:
        files.create_text(
            self.spark, self._marker(batch_id, state), json.dumps(content)
        )


class AppendOnlyTable(MergedTable):
    """A table where each batch only appends files, so write cost scales with batch size rather than table size.

    Rows are tagged with their `batch_id`. A partition with too many small files is compacted using the same staged
    rewrite as a merge, and `reduce`, if given, then aggregates its rows. Only the latest batch may be replayed.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        columns: dict[str, str],
        partition: str,
        reduce: Callable[[DataFrame], DataFrame] | None = None,
    ):
        super().__init__(spark, location, {**columns, "batch_id": "bigint"}, partition)
        self._reduce = reduce

    def current(self) -> DataFrame:
        """Return the stored rows without `batch_id`, applying `reduce` if one was given."""
        df = self.read().drop("batch_id")
        return self._reduce(df) if self._reduce else df

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch of distinct rows, skipping any already written by an interrupted attempt at the same batch."""
        df = self._as_declared(df.withColumn("batch_id", F.lit(batch_id)))
        if not files.exists(self.spark, self.location):
            self._add_files(df)
            return
        with temporary(df) as batch_df:
            existing_df = self._tidied(self.partitions_of(batch_df), batch_id)
            self._add_files(
                batch_df.subtract(existing_df.filter(F.col("batch_id") == batch_id))
            )

    def append_new(self, df: DataFrame, batch_id: int, key: list[str]) -> DataFrame:
        """Deduplicate the batch, append the rows with new keys, and return all rows stored for this batch ID.

        Rows with the same key must be exact duplicates. Duplicates share a partition, so checking it finds them however
        far apart they arrive. A range filter on the first key column enables file skipping. The batch is materialized
        first, so a small one is broadcast and the existing rows are not shuffled.
        """
        df = df.distinct().withColumn("batch_id", F.lit(batch_id))
        if not files.exists(self.spark, self.location):
            self._add_files(df)
            return self.read()
        with temporary(df) as batch_df:
            partitions, low, high = batch_df.agg(
                F.collect_set(self.partition), F.min(key[0]), F.max(key[0])
            ).first()
            existing_df = self._tidied(partitions, batch_id).filter(
                F.col(key[0]).between(low, high)
            )
            self._add_files(
                batch_df.join(
                    existing_df.join(batch_df, key, "left_semi"), key, "left_anti"
                )
            )
        return self.read(partitions).filter(F.col("batch_id") == batch_id)

    def _add_files(self, df: DataFrame) -> None:
        """Stage files and move them into the table. Spark's append mode could also commit a crashed job's output."""
        staging = files.WorkFolder(self.spark, self.location, "_staging")
        try:
            self._writer(df).parquet(staging.path)
            staging.hand_over(self.location)
        finally:
            staging.remove()

    def _is_crowded(self, partition) -> bool:
        partition_path = files.join(self.location, f"{self.partition}={partition}")
        file_count, size = (
            files.get_disk_usage(self.spark, partition_path)
            if files.exists(self.spark, partition_path)
            else (0, 0)
        )
        return file_count > SPARE_FILES + size // SMALL_FILE_BYTES

    def _tidied(self, partitions: list, batch_id: int) -> DataFrame:
        """Read `partitions` after compacting any with too many files. Rows of the current batch are not reduced."""
        compaction_progress = self.resume()
        if partitions_to_compact := list(filter(self._is_crowded, partitions)):
            df = self.read(partitions_to_compact)
            if self._reduce:
                committed_df = self._reduce(
                    df.filter(F.col("batch_id") != batch_id).drop("batch_id")
                )
                committed_df = committed_df.withColumn("batch_id", F.lit(batch_id - 1))
                df = df.filter(F.col("batch_id") == batch_id).unionByName(committed_df)
            self._rewrite(df, compaction_progress.next_batch)
        return self.read(partitions)

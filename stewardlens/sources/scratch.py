"""Materialize intermediate results as Parquet in the cluster's shared checkpoint directory.

A materialized table survives executor loss and truncates the query plan. It also has accurate size statistics, so
Spark broadcasts it only when it really is small, whereas the estimates carried by `DataFrame.checkpoint` multiply
with every self-join of an iterative job.
"""

import tempfile
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from stewardlens.sources.files import WorkFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"
PARTS_PER_MERGE = 16

# Maps each shared directory to this process's subdirectory for intermediate results.
_intermediate_folders: dict[str, WorkFolder] = {}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="stewardlens-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, purpose: str) -> WorkFolder:
    """Return a new scratch directory under the shared checkpoint directory."""
    return WorkFolder(spark, get_shared_folder(spark), f"stewardlens-{purpose}")


def _create_step_folder(spark: SparkSession) -> WorkFolder:
    parent = _intermediate_folders.setdefault(
        get_shared_folder(spark), create_scratch_folder(spark, "steps")
    )
    return WorkFolder(spark, parent.path, "step")


def release_intermediates(spark: SparkSession) -> None:
    """Delete the intermediate results saved by this process. DataFrames that depend on them become unusable."""
    if folder := _intermediate_folders.pop(get_shared_folder(spark), None):
        folder.remove()


@dataclass(frozen=True)
class Saved:
    """An intermediate result on shared storage, with a row count observed during the write."""

    rows: DataFrame
    count: int
    folder: WorkFolder


def _write_and_reload(frame: DataFrame, folder: WorkFolder) -> DataFrame:
    frame.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(folder.path)
    return frame.sparkSession.read.schema(frame.schema).parquet(folder.path)


def materialize(frame: DataFrame) -> DataFrame:
    """Write and reload a DataFrame so that downstream steps can reuse it without recomputation."""
    return _write_and_reload(frame, _create_step_folder(frame.sparkSession))


def save(frame: DataFrame, counting: str = "true") -> Saved:
    """Materialize a DataFrame and, in the same pass, count the rows matching the SQL predicate `counting`."""
    folder = _create_step_folder(frame.sparkSession)
    observation = Observation()
    saved_df = _write_and_reload(
        frame.observe(observation, F.expr(f"count_if({counting}) AS counted")), folder
    )
    return Saved(saved_df, observation.get["counted"], folder)


def iterate(
    start: DataFrame, step: Callable[[DataFrame], DataFrame], condition: str = "active"
) -> DataFrame:
    """Repeatedly apply `step` to its own output while any row matches the SQL predicate `condition`.

    Each state is materialized, then deleted once the next one is written. There is no iteration limit.
    """
    state = save(start, condition)
    while state.count:
        previous = state
        state = save(step(state.rows), condition)
        previous.folder.remove()
    return state.rows


def read_union(parts: Sequence[Saved]) -> DataFrame:
    """Read the union of saved results that share a schema in a single scan."""
    first_df = parts[0].rows
    return first_df.sparkSession.read.schema(first_df.schema).parquet(
        *(part.folder.path for part in parts)
    )


class TieredResultStore:
    """Accumulates the results of an iterative search, where each iteration writes only its new rows.

    `reduce` combines rows from several iterations into one per key. Parts are merged by tiered compaction, so both
    the directory count and the write amplification are logarithmic in the number of iterations.
    """

    def __init__(self, initial_part: Saved, reduce: Callable[[DataFrame], DataFrame]):
        self._parts = [initial_part]
        self._reduce = reduce
        self._added = 1

    @property
    def rows(self) -> DataFrame:
        """All rows accumulated so far, before the final reduction."""
        return read_union(self._parts)

    def add(self, part: Saved) -> None:
        """Take ownership of an iteration's result. It stays readable until the next one is added."""
        part_count = self._added
        while part_count % PARTS_PER_MERGE == 0:
            self._merge(PARTS_PER_MERGE)
            part_count //= PARTS_PER_MERGE
        self._parts.append(part)
        self._added += 1

    def finish(self) -> DataFrame:
        """Compact all parts into one directory and return the reduced rows."""
        self._merge(len(self._parts))
        return self.rows

    def _merge(self, count: int) -> None:
        parts_to_merge = self._parts[-count:]
        self._parts[-count:] = [save(self._reduce(read_union(parts_to_merge)))]
        for part in parts_to_merge:
            part.folder.remove()


@contextmanager
def temporary(frame: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame for a `with` block and delete it on exit, so long-running jobs do not leak files."""
    folder = _create_step_folder(frame.sparkSession)
    try:
        yield _write_and_reload(frame, folder)
    finally:
        folder.remove()

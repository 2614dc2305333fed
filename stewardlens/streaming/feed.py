"""Base classes for streaming feeds: file ingestion, checkpointing and exactly-once aggregation."""

from abc import ABC, abstractmethod
from datetime import timedelta
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from stewardlens.sources import files
from stewardlens.sources.incremental import AppendOnlyTable
from stewardlens.sources.reader import locate, read_stream
from stewardlens.sources.relations import Relation

# Process a backlog in micro-batches of roughly this size to limit the work lost on failure.
MAX_BATCH_BYTES = 256 * 2**30


class Feed(ABC):
    """A streaming job that incrementally updates the tables in `<output>/<name>` from one log.

    The checkpoint is stored in the same directory, so a feed restarted with the same output resumes where it
    stopped. Spark then replays the unfinished micro-batch, so `store` must be idempotent.
    """

    name: ClassVar[str]
    log: ClassVar[Relation]

    def __init__(self, spark: SparkSession, output: str):
        self.spark = spark
        self.folder = files.join(output, self.name)

    @abstractmethod
    def select(self, df: DataFrame) -> DataFrame:
        """Filter and project the input. Applied to the stream, so it can be pushed down to the file scan."""

    @abstractmethod
    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the feed's tables with one micro-batch of selected rows."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the feed's current result."""

    def start(
        self,
        source: str,
        every: timedelta | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> StreamingQuery:
        """Stream the log from `source` at trigger interval `every`. If unset, process the available data and stop."""
        stream_df = read_stream(
            self.spark, self.log, locate(self.spark, source, self.log), max_batch_bytes
        )
        trigger = (
            {"processingTime": f"{every.total_seconds()} seconds"}
            if every
            else {"availableNow": True}
        )
        writer = (
            self.select(stream_df)
            .writeStream.foreachBatch(self.store)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=files.join(self.folder, "checkpoint"))

    def run(
        self,
        source: str,
        every: timedelta | None = None,
        max_batch_bytes: int = MAX_BATCH_BYTES,
    ) -> DataFrame:
        """Start the feed, wait for it to terminate, and return its result."""
        query = self.start(source, every, max_batch_bytes)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()


class AggregateFeed(Feed):
    """A feed that maintains mergeable aggregates, such as sums, minima and maxima.

    Each micro-batch appends partial aggregates, which are merged with earlier ones on read and during compaction.
    """

    columns: ClassVar[dict[str, str]]
    partition: ClassVar[str]

    def __init__(self, spark: SparkSession, output: str):
        super().__init__(spark, output)
        self.table = AppendOnlyTable(
            spark,
            files.join(self.folder, "current"),
            self.columns,
            self.partition,
            self.totals,
        )

    @abstractmethod
    def totals(self, df: DataFrame) -> DataFrame:
        """Aggregate rows that have the table's columns into one row per key."""

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append(self.totals(batch_df), batch_id)

    def read(self) -> DataFrame:
        return self.table.current().drop(self.partition)

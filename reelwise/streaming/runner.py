"""Sources, sinks and query lifecycle helpers shared by the streaming jobs.

A sink writes batch ``n`` as segment ``n + 1``. When Spark replays a batch after a failure, the
segment is written only if it isn't already committed, which gives exactly-once semantics.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelwise.session import temporary_defaults
from reelwise.sources.folders import ScratchStorage, TableFolder
from reelwise.sources.segments import AppendTable
from reelwise.sources.tables import SCHEMAS, filter_finite_ratings

FILES_PER_BATCH = 1000
POLL_SECONDS = 1

# State grows with the number of events, so use RocksDB to keep it on disk, off the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class StreamJob:
    """A set of configured stream writers and a ``read`` callable for their current result.

    A job recreated with the same folder resumes from its checkpoints.
    """

    spark: SparkSession
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def start(self, **trigger: str | bool) -> list[StreamingQuery]:
        """Start the queries asynchronously with a trigger such as ``processingTime="1 minute"``."""
        with temporary_defaults(self.spark, STATE_SETTINGS):
            return [
                (w.trigger(**trigger) if trigger else w).start() for w in self.writers
            ]

    def run(self, **trigger: str | bool) -> DataFrame:
        """Run until all queries terminate and return the result. If one fails, stop them all."""
        queries = self.start(**trigger)
        try:
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(POLL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def catch_up(self) -> DataFrame:
        """Process all available data in micro-batches, then stop and return the result."""
        return self.run(availableNow=True)


def read_stream(
    spark: SparkSession,
    input_dir: str,
    table: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream Parquet files from ``input_dir`` using the declared schema of ``table``."""
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(input_dir)


def deduplicate_events(feed: DataFrame) -> DataFrame:
    """Filter to events with a finite rating and deduplicate by ``event_id``.

    No watermark is set, because arbitrarily late events must still be counted and their duplicates
    detected. The trade-off is unbounded state: one ID per event.
    """
    return filter_finite_ratings(feed).dropDuplicates(["event_id"])


def table_sink(
    stream_df: DataFrame,
    table: AppendTable,
    checkpoint: TableFolder,
    transform: Callable[[DataFrame, ScratchStorage], DataFrame] | None = None,
) -> DataStreamWriter:
    """Build a writer that adds each batch's new or updated rows to a table.

    If given, ``transform`` is applied first and receives scratch storage that is cleaned up after
    the batch. Segment 0 is reserved for the table's seed rows.
    """

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        segment_number = batch_id + 1
        if table.has_segment(segment_number):
            # Already committed, but Spark must still evaluate the batch to rebuild its state.
            batch_df.write.format("noop").mode("append").save()
        elif transform is None:
            table.add(batch_df, segment_number)
        else:
            # Materialize the batch, since lookups need its size and may read it more than once.
            with ScratchStorage() as scratch:
                table.add(transform(scratch.store(batch_df), scratch), segment_number)

    writer = stream_df.writeStream.outputMode("update").foreachBatch(write_batch)
    return writer.option("checkpointLocation", checkpoint.path)

"""Shared lifecycle for streaming jobs: startup, checkpointing and recovery."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cartilha.lake import Lake
from cartilha.location import Location
from cartilha.runtime import SHUFFLE_SETTING, get_parallelism, tuned
from cartilha.sources.keyed_table import KeyedTable
from cartilha.sources.table import Table

# Late data is always accepted, so there are no watermarks and state is unbounded. Store it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    # This check guards chained stateful operators against watermark drops; we use no watermarks.
    "spark.sql.streaming.statefulOperator.checkCorrectness.enabled": "false",
}


@dataclass(frozen=True)
class AppendTable:
    """A table with one partition per micro-batch. A replayed batch overwrites its own partition."""

    location: Location
    schema: StructType

    def append(self, df: DataFrame, batch_id: int) -> None:
        Table(self.location / f"batch_id={batch_id}").write(df)

    def read(self) -> DataFrame:
        return Table(self.location).read_or_empty(self.schema).select(self.schema.names)


@dataclass(frozen=True)
class StreamJob:
    """A streaming DataFrame and the micro-batch writer that keeps `table` up to date.

    Progress and state are checkpointed in the lake under the job's name. On restart, Spark
    replays the unfinished batch, so `write_batch` must be idempotent. `resume` runs at every
    startup to handle work deferred by earlier runs.
    """

    name: str
    lake: Lake
    rows: DataFrame
    write_batch: Callable[[DataFrame, int], None]
    table: KeyedTable | AppendTable
    output_mode: str = "update"
    resume: Callable[[], None] | None = None

    def start(self, interval: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "1 minute", or else `availableNow`."""
        if self.resume:
            self.resume()
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        writer = (
            self.rows.writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
            .option(
                "checkpointLocation", (self.lake.root / "checkpoints" / self.name).uri
            )
            .trigger(**trigger)
        )
        spark = self.rows.sparkSession
        with tuned(
            spark, {**_STATE_SETTINGS, SHUFFLE_SETTING: str(get_parallelism(spark))}
        ):
            return writer.start()

    def catch_up(self) -> DataFrame:
        """Process all input that has arrived since the last run, and return the stored table."""
        self.start().awaitTermination()
        return self.table.read()

"""File watchers that poll a directory and feed new files to a streaming job.

Spark's file source skips empty files and names that start with `_`, and never reprocesses a
path. A watcher therefore lists the whole directory and appends unseen files to an arrivals
table, which serves as the streaming source.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from cartilha.lake import BRONZE, Lake
from cartilha.location import Location
from cartilha.runtime import create_scratch_folder, scratch_scope, stage
from cartilha.sources.objects import list_objects
from cartilha.streaming import files
from cartilha.streaming.job import StreamJob

_ARRIVAL_SCHEMA = "path string, modified_at timestamp, size bigint, uri string"


@dataclass(frozen=True)
class Watcher:
    """Streams the files in `folder` under `root` to a job, once per distinct `identity` key."""

    name: str
    lake: Lake
    root: Location
    folder: str
    identity: Sequence[str]
    build: Callable[[DataFrame, Lake], StreamJob]

    def look(self) -> None:
        """Append files that are new or modified since the last poll to the arrivals table."""
        with scratch_scope(self.lake.spark):
            seen_df = self.lake.spark.read.schema(_ARRIVAL_SCHEMA).parquet(
                self._arrivals()
            )
            new_df = stage(
                list_objects(self.root, self.folder).join(
                    seen_df, [*self.identity], "anti"
                )
            )
            if not new_df.isEmpty():
                new_df.hint("rebalance").write.parquet(self._arrivals(), mode="append")

    def catch_up(self) -> DataFrame:
        """Process the files currently in the directory and return the job's table."""
        self.look()
        return self._job().catch_up()

    def start(self, interval: str) -> list[StreamingQuery]:
        """Poll and process at an interval such as "1 minute", and return both running queries."""
        rate_writer = self.lake.spark.readStream.format("rate").load().writeStream
        poll_writer = rate_writer.foreachBatch(lambda *_: self.look()).trigger(
            processingTime=interval
        )
        checkpoint_uri = create_scratch_folder(self.lake.spark).uri
        return [
            self._job().start(interval),
            poll_writer.start(checkpointLocation=checkpoint_uri),
        ]

    def _job(self) -> StreamJob:
        arrivals_df = self.lake.spark.readStream.schema(_ARRIVAL_SCHEMA).parquet(
            self._arrivals()
        )
        return self.build(arrivals_df, self.lake)

    def _arrivals(self) -> str:
        folder = self.lake.root / "arrivals" / self.name
        if not folder.exists():
            (folder / "_SUCCESS").touch()
        return folder.uri


def drop_folder(lake: Lake, folder: str) -> Watcher:
    """Build a watcher that ingests each file on arrival and again whenever it is rewritten."""
    root = Location.of(lake.spark, folder)
    version_columns = ("uri", "modified_at", "size")
    if not root.exists():
        raise FileNotFoundError(f"There is no folder {root}")
    return Watcher(
        "drop_folder", lake, root, "", version_columns, files.bronze_ingestion
    )


def bronze(lake: Lake) -> Watcher:
    """Build a watcher that cleans each feed file once, when it first appears in Bronze."""
    return Watcher("bronze", lake, lake.root, BRONZE, ("path",), files.file_cleaning)

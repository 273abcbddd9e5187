"""Directory layout of the data lake."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

from cartilha.location import Location
from cartilha.model import STATE, YEAR
from cartilha.runtime import create_scratch_folder
from cartilha.sources.table import Table

BRONZE = "bronze/"
SILVER = "silver/"
GOLD = "gold/"
SILVER_TABLE = "alfabetizacao_integrado"


class Lake:
    """A data lake on any file system that Spark can access.

    bronze/FEED/FILE      raw files, byte for byte
    manifests/bronze      one JSON ingestion record per raw file
    cleaned/              files processed by incremental updates, and their cleaned rows
    silver/NAME           cleaned and joined tables
    gold/NAME             analytical datasets
    reports/NAME          rejections, removals and check results from each job's last run
    results/ID            saved results of SQL statements
    models/NAME/ID        every trained version of each model
    runs/ID               progress of end-to-end runs
    checkpoints/NAME      streaming progress and state
    arrivals/NAME         files detected by each watcher
    workspace/PATH        staged and superseded versions of the table at PATH
    """

    def __init__(self, spark: SparkSession, root: object):
        self.spark = spark
        self.root = Location.of(spark, root)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty temporary lake in the shared folder, kept until the application exits."""
        return cls(spark, create_scratch_folder(spark))

    def table(
        self, path: str, partitions: Mapping[str, str] | None = None, **kwargs
    ) -> Table:
        workspace = self.root / "workspace" / path
        return Table(self.root / path, partitions or {}, workspace=workspace, **kwargs)

    @property
    def silver(self) -> Table:
        """The Silver table of rates joined to targets, partitioned by year and state."""
        return self.table(
            f"{SILVER}{SILVER_TABLE}", {YEAR: "int", STATE: "string"}, is_open=True
        )

    def gold(self, name: str) -> Table:
        return self.table(f"{GOLD}{name}")

    def report(self, name: str) -> Table:
        return self.table(f"reports/{name}")

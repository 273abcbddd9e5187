"""A table with one row per key, designed for frequent upserts.

Data is stored as plain files that are up to date after every upsert. When partitioned by `BUCKET`,
an upsert reads and rewrites only the buckets that contain its keys.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.operators.keys import lookup
from cartilha.runtime import scratch_scope, stage
from cartilha.sources.table import Table

BUCKET = "bucket"

BUCKETS_SETTING = "spark.cartilha.buckets"
DEFAULT_BUCKETS = 16


@dataclass(frozen=True)
class KeyedTable:
    """A table upserted by `keys`, which must include every partition column except `BUCKET`."""

    table: Table
    keys: Sequence[str]
    schema: StructType

    def read(self) -> DataFrame:
        return self._stored().select(self.schema.names)

    def beside(self, updates_df: DataFrame) -> DataFrame:
        """Return the stored rows, with their bucket, in the partitions affected by `updates_df`."""
        if not self.table.is_partitioned():
            return self._bucketed(self._stored())
        return self.table.in_partitions_of(self._stored(), self._bucketed(updates_df))

    def align_with(self, updates_df: DataFrame) -> None:
        """Align a new table's buckets with the tasks of `updates_df`, which is shuffled by key.

        Each task then writes its own range of buckets instead of a small file in every bucket. The
        task count is persisted in a marker file so later updates map keys to the same buckets.
        """
        self.table.recover()
        if not self.table.has_files() and not _read_marker(self.table, "tasks"):
            _write_marker(self.table, "tasks", updates_df.rdd.getNumPartitions())

    def upsert(self, updates_df: DataFrame) -> None:
        """Insert or replace rows by key. The operation is idempotent.

        `updates_df` must have at most one row per key and may be derived from this table.
        """
        updates_df = self._bucketed(updates_df.select(self.schema.names))
        self.table.recover()
        if not self.table.has_files():
            self.table.write(updates_df)
            return
        with scratch_scope(self.table.spark):
            updates_df = stage(updates_df)
            if not updates_df.isEmpty():
                unchanged_df = lookup(
                    self.beside(updates_df),
                    updates_df.select(*self.keys),
                    self.keys,
                    "anti",
                )
                self.table.rewrite(unchanged_df.unionByName(updates_df))

    def _stored(self) -> DataFrame:
        schema = StructType([*self.schema])
        if BUCKET in self.table.partitions:
            schema.add(BUCKET, "integer")
        return self.table.read_or_empty(schema)

    def _bucketed(self, df: DataFrame) -> DataFrame:
        is_bucketed = BUCKET in self.table.partitions
        return with_bucket(df, self.keys, self.table) if is_bucketed else df


def with_bucket(df: DataFrame, keys: Sequence[str], table: Table) -> DataFrame:
    num_buckets = resolve_bucket_count(table)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets))
    if num_tasks := _read_marker(table, "tasks"):
        # Match Spark's hash partitioning and assign each task an equal range of buckets.
        task_index = F.pmod(F.hash(*keys), F.lit(num_tasks)).cast("long")
        bucket = F.floor((task_index * num_buckets + bucket) / num_tasks)
    return df.withColumn(BUCKET, bucket.cast("int"))


def resolve_bucket_count(table: Table) -> int:
    """Return the bucket count, which is fixed from the session config when the table is created.

    Changing the count would map existing keys to different buckets, so a non-default count is
    recorded in the name of an empty marker file next to the table before the first write.
    """
    if stored_count := _read_marker(table, "buckets"):
        return stored_count
    configured_count = int(table.spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
    if configured_count < 1:
        raise ValueError(f"{BUCKETS_SETTING} must be at least 1")
    if configured_count == DEFAULT_BUCKETS or table.is_partitioned():
        return DEFAULT_BUCKETS
    _write_marker(table, "buckets", configured_count)
    return configured_count


def _write_marker(table: Table, name: str, value: int) -> None:
    (table.location.parent / f"_{table.location.name}.{name}-{value}").touch()


def _read_marker(table: Table, name: str) -> int | None:
    markers = table.location.parent.glob(f"_{table.location.name}.{name}-*")
    return int(markers[0].name.rpartition("-")[2]) if markers else None

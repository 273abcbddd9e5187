"""Read, overwrite and merge tables stored as directories of plain Parquet or JSON files.

A table supports one writer at a time. Writes are staged in a workspace outside its directory:

draft-ID     a new table version that is being written
ready        a complete new version, waiting to replace the table
pending/ID   the rows of a partial rewrite, waiting to be committed
incoming/ID  the completed partitions of a merge, waiting to be moved into the table
retired/ID   an archive of versions and partitions that were replaced or emptied
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from cartilha.functions.sql import quoted
from cartilha.location import Location
from cartilha.operators.columns import has_columns, union_all, cast_columns
from cartilha.operators.keys import lookup
from cartilha.operators.ordering import sort_balanced
from cartilha.runtime import checkpoint, new_sortable_id, scratch_scope, stage, tuned
from cartilha.sources.layout import Layout, common_type, full_value, infer_layout

log = logging.getLogger(__name__)

# Listing a year's state partitions is faster on the driver than in a separate Spark job.
LISTING_SETTINGS = {"spark.sql.sources.parallelPartitionDiscovery.threshold": "2048"}

# Opening a file per partition dominates the write cost, so even a small load uses every core.
_WRITE_SETTINGS = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "4kb"}

_FORMAT_OPTIONS = {
    "parquet": {"compression": "snappy", "mergeSchema": "true"},
    "json": {"timeZone": "UTC", "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"},
}

_MAX_FOLDER_NAME_BYTES = 255
_DIGEST_PREFIX = "sha256-"

SortOrder = Sequence[Column | str]


@dataclass(frozen=True)
class Table:
    """A file-based table. `partitions` maps partition columns to their types.

    `is_open` allows for schema drift between loads and for files written by other tools.
    """

    location: Location
    partitions: Mapping[str, str] = field(default_factory=dict)
    format: str = "parquet"
    workspace: Location | None = None
    is_open: bool = False

    @property
    def spark(self) -> SparkSession:
        return self.location.spark

    def is_partitioned(self) -> bool:
        return self.location.holds("*=*")

    def has_files(self) -> bool:
        return self.location.holds(f"{{*=*,*.{self.format}}}")

    def read(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table, merging the schemas of all files unless `schema` is given.

        Without a schema, conflicting types are widened and stored columns take precedence over
        directory names. Raises `FileNotFoundError` if the directory is missing or has no data
        files. If a swap was interrupted between its two renames, reads the staged version instead.
        """
        if not self.has_files():
            if self._ready.exists():
                return replace(self, location=self._ready, workspace=None).read(schema)
            raise FileNotFoundError(f"There is no table at {self.location}")
        if schema is not None:
            return self._load_declared(schema)
        merged_schema = self.uniform_schema()
        return (
            self._load(merged_schema)
            if merged_schema
            else self._load_mixed(self.layout())
        )

    def read_or_empty(self, schema: StructType | str | None = None) -> DataFrame:
        """Read the table, or return an empty DataFrame if it has no files. Other errors propagate."""
        try:
            return self.read(schema)
        except FileNotFoundError:
            return self.spark.createDataFrame([], schema or StructType()).limit(0)

    def uniform_schema(self) -> StructType | None:
        """Return a schema that lets any reader load all files correctly, or None if none exists."""
        try:
            schema = self._load(None, recursiveFileLookup="true").schema
        except AnalysisException as error:
            if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
                raise
            raise FileNotFoundError(f"There is no table at {self.location}") from error
        except Py4JJavaError as error:
            if "CANNOT_MERGE_SCHEMAS" not in str(error):
                raise
            return None
        schema = StructType([*schema])
        partitions = self._stored_partitions()
        if partitions and self.location.holds(f"*.{self.format}"):
            return None
        for name, dtype in partitions.items():
            if {name, full_value(name)} & set(schema.names):
                return None
            schema.add(name, DataType.fromDDL(dtype))
        return schema

    def shortened_partitions(self) -> list[str]:
        """Return the partition columns that have at least one hashed directory name."""
        return [
            name
            for depth, (name, dtype) in enumerate(self.partitions.items())
            if dtype == "string"
            and self.location.holds(f"{'*/' * depth}*={_DIGEST_PREFIX}*")
        ]

    def layout(self) -> Layout:
        return infer_layout(self.location, self._stored_partitions())

    def write(self, df: DataFrame, order_by: SortOrder = ()) -> int:
        """Overwrite only the partitions present in `df` and return the number of rows written.

        If `df` lacks the partition columns, the whole table is replaced with unpartitioned files in
        the given order. If the table is already partitioned, such rows go to the null partitions.
        """
        self.recover()
        if self.is_open and (has_columns(df, self.partitions) or self.is_partitioned()):
            df = self.conform(df)
        # Checkpoint to avoid computing the input twice, for range sampling and for the sort.
        return self._overwrite(
            sort_balanced(checkpoint(df), order_by) if order_by else df
        )

    def store(self, df: DataFrame) -> DataFrame:
        """Write `df` and read back the resulting table."""
        self.write(df)
        return self.read_or_empty(df.schema).select(*map(quoted, df.columns))

    def publish(self, df: DataFrame, order_by: SortOrder = ()) -> int:
        """Stage `df`, then replace the whole table with it. Empty input leaves the table as is."""
        with self.draft() as staging_table:
            if row_count := staging_table.write(df, order_by):
                self.install(staging_table)
        return row_count

    @contextmanager
    def draft(self) -> Iterator[Table]:
        """Yield an empty staging table for the next version, deleted on exit unless installed."""
        self.recover()
        staging_table = Table(
            self._workspace / f"draft-{new_sortable_id()}", self.partitions, self.format
        )
        try:
            yield staging_table
        finally:
            staging_table.location.discard()

    def install(self, staging_table: Table) -> None:
        """Swap in `staging_table` using renames, which `recover` can complete if interrupted."""
        staging_table.location.move_to(self._ready)
        self._swap()

    def rewrite(self, df: DataFrame) -> int:
        """Like `write`, for rows derived from this table. Call `recover` before reading the table.

        Spark deletes a partition before moving its replacement in, so a failure in between would
        lose data. The new rows are therefore staged in the workspace first, allowing the next
        writer to replay an interrupted write.
        """
        pending_dir = self._workspace / "pending" / new_sortable_id()
        df.write.parquet(pending_dir.uri)
        (pending_dir / "_READY").touch()
        row_count = self._overwrite(
            self.spark.read.schema(df.schema).parquet(pending_dir.uri)
        )

        # Delete the marker first so that a partially deleted directory is never replayed.
        (pending_dir / "_READY").discard()
        pending_dir.discard()
        return row_count

    def merge(self, inserts_df: DataFrame, deletes_df: DataFrame) -> None:
        """Delete stored rows that match `deletes_df` on all its columns, and insert `inserts_df`.

        Only affected partitions are written, once each, and committed by renames that `recover`
        can complete. Replaced or emptied partitions are archived. If `deletes_df` also matches
        every row of `inserts_df`, the merge is safe to retry after a failure.

        Both inputs are evaluated twice and must be deterministic.
        """
        self.recover()
        if not self.has_files():
            self._overwrite(inserts_df)
            return
        if not self.partitions:
            raise ValueError(
                f"Cannot merge into {self.location}, which has no partitions"
            )
        with scratch_scope(self.spark):
            inserts_df = (
                self.conform(inserts_df)
                if self.is_open or not self.is_partitioned()
                else inserts_df
            )
            stored_df = self.read(None if self.is_open else inserts_df.schema)
            affected_partitions_df = self._touched(stored_df, inserts_df, deletes_df)
            stored_df = self.in_partitions_of(stored_df, affected_partitions_df)
            unchanged_df = lookup(
                stored_df, deletes_df, deletes_df.columns, "left_anti"
            )
            incoming_dir = self._workspace / "incoming" / new_sortable_id()
            with self.draft() as staging_table:
                staging_table.write(union_all([unchanged_df, inserts_df]))
                staging_table.location.move_to(incoming_dir)
            self._move_in(incoming_dir)
            incoming_dir.discard()

            empty_partitions_df = affected_partitions_df.filter("emptied")
            if not empty_partitions_df.isEmpty():
                for (partition_uri,) in self._folders(
                    empty_partitions_df
                ).toLocalIterator():
                    self._retire(Location(self.spark, unquote(partition_uri)))

    def conform(self, df: DataFrame) -> DataFrame:
        """Prepare the table for a partition overwrite and return `df` cast to the table's types.

        If a column needs type widening or a stored row is in the wrong partition directory, the
        whole table is rewritten first, preserving all rows.
        """
        if not self.has_files():
            return df
        layout = infer_layout(self.location, self.partitions)
        widened_types = {
            name: common_type({dtype, layout.types[name]})
            for name, dtype in df.dtypes
            if layout.types.get(name, dtype) != dtype and name not in self.partitions
        }
        if layout.misplaced or not widened_types.items() <= layout.types.items():
            log.warning(
                "Rewriting %s, whose files do not fit the new load", self.location
            )
            self._replace(cast_columns(self._load_mixed(layout), widened_types))
        return cast_columns(df, widened_types)

    def harmonize(self) -> int:
        """Rewrite the table with a uniform schema and every row in its correct partition."""
        self.recover()
        return self._replace(self.read())

    def recover(self) -> None:
        """Complete any replacement, merge or rewrite that was interrupted in an earlier run."""
        if self._ready.exists():
            log.warning("Finishing an interrupted replacement of %s", self.location)
            self._swap()
        for incoming_dir in self._workspace.glob("incoming/*"):
            if self._move_in(incoming_dir):
                log.warning("Finished an interrupted merge into %s", self.location)
        for ready_marker in self._workspace.glob("pending/*/_READY"):
            applied_marker = ready_marker.parent / "_APPLIED"
            if not applied_marker.exists():
                log.warning("Finishing an interrupted rewrite of %s", self.location)
                self._overwrite(self.spark.read.parquet(ready_marker.parent.uri))
                applied_marker.touch()

    def in_partitions_of(self, stored_df: DataFrame, other_df: DataFrame) -> DataFrame:
        """Filter `stored_df` to the partitions present in `other_df` without scanning the rest.

        The join is written to trigger dynamic partition pruning: an equi-join against a filtered
        side that Spark's statistics show to be small.
        """
        partition_key = F.to_json(F.struct(*self.partitions))
        partitions_df = stage(
            other_df.select(*self.partitions)
            .distinct()
            .select(partition_key.alias("name"))
        )
        partitions_df = partitions_df.filter("name <> ''")
        return stored_df.join(
            partitions_df, partition_key == partitions_df["name"], "left_semi"
        )

    @property
    def _workspace(self) -> Location:
        return (
            self.workspace or self.location.parent / "_workspace" / self.location.name
        )

    @property
    def _ready(self) -> Location:
        return self._workspace / "ready"

    def _stored_partitions(self) -> Mapping[str, str]:
        return self.partitions if self.partitions and self.is_partitioned() else {}

    def _load(self, schema: StructType | str | None, **options: str) -> DataFrame:
        options |= {
            "pathGlobFilter": f"*.{self.format}",
            **_FORMAT_OPTIONS[self.format],
        }
        with tuned(self.spark, LISTING_SETTINGS):
            return self.spark.read.load(
                self.location.uri, self.format, schema, **options
            )

    def _load_declared(self, schema: StructType | str) -> DataFrame:
        hashed_cols = self.shortened_partitions()
        schema = StructType(
            [*(StructType.fromDDL(schema) if isinstance(schema, str) else schema)]
        )
        for name in hashed_cols:
            schema.add(full_value(name), "string")
        df = self._load(schema)
        for name in hashed_cols:
            df = df.withColumn(name, F.coalesce(full_value(name), name)).drop(
                full_value(name)
            )
        return df

    def _load_mixed(self, layout: Layout) -> DataFrame:
        return union_all(
            self._load(scan.schema, recursiveFileLookup="true")
            .filter(scan.condition)
            .selectExpr(*scan.columns)
            for scan in layout.scans
        )

    def _touched(
        self, stored_df: DataFrame, inserts_df: DataFrame, deletes_df: DataFrame
    ) -> DataFrame:
        """Return the partitions affected by a merge, flagging those left empty as `emptied`."""
        partition_cols = list(self.partitions)
        is_deleted = F.col("row:goes").isNotNull()
        flagged_df = lookup(
            stored_df,
            deletes_df.withColumn("row:goes", F.lit(True)),
            deletes_df.columns,
        )
        old_df = flagged_df.select(
            *partition_cols, is_deleted.alias("changes"), is_deleted.alias("goes")
        )
        new_df = (
            inserts_df[partition_cols].distinct().select("*", F.lit(True), F.lit(False))
        )
        agg_exprs = F.bool_or("changes").alias("touched"), F.bool_and("goes").alias(
            "emptied"
        )
        return stage(
            old_df.union(new_df)
            .groupBy(partition_cols)
            .agg(*agg_exprs)
            .filter("touched")
        )

    def _folders(self, partitions_df: DataFrame) -> DataFrame:
        """Return the percent-encoded URI of each given partition that contains rows."""
        safe_values_df = partitions_df.withColumns(
            {col: _safe_partition_value(col) for col in self._text_partitions()}
        )
        stored_df = self._load(
            ", ".join(f"{name} {dtype}" for name, dtype in self.partitions.items())
        )
        partition_uri = F.regexp_replace("_metadata.file_path", "/[^/]*$", "").alias(
            "folder"
        )
        matched_df = self.in_partitions_of(
            stored_df.select("*", partition_uri), safe_values_df
        )
        return stage(matched_df.select("folder").distinct())

    def _text_partitions(self) -> list[str]:
        return [name for name, dtype in self.partitions.items() if dtype == "string"]

    def _replace(self, df: DataFrame) -> int:
        with self.draft() as staging_table:
            row_count = staging_table.write(df)
            self.install(staging_table)
        return row_count

    def _swap(self) -> None:
        archive_dir = self._retire(self.location) if self.location.exists() else None
        try:
            self._ready.move_to(self.location)
        finally:
            if archive_dir and not self.location.exists():
                archive_dir.move_to(self.location)

    def _move_in(self, incoming_dir: Location) -> int:
        """Move the partitions remaining in `incoming_dir` into the table and return their count."""
        partition_glob = "/".join("*=*" for _ in self.partitions)
        return incoming_dir.move_each(
            partition_glob,
            self.location,
            self._workspace / "retired" / new_sortable_id(),
        )

    def _retire(self, directory: Location) -> Location:
        archive_dir = self._workspace / "retired" / new_sortable_id() / directory.name
        directory.move_to(archive_dir)
        return archive_dir

    def _overwrite(self, df: DataFrame) -> int:
        partition_cols = list(self.partitions)
        keep_others = bool(partition_cols) and self.is_partitioned()
        if keep_others:
            missing_cols = [name for name in partition_cols if name not in df.columns]
            df = df.withColumns(
                {col: F.lit(None).cast(self.partitions[col]) for col in missing_cols}
            )
        if not partition_cols or not has_columns(df, partition_cols):
            return self._save(df, [], keep_others=False)[0]

        string_cols = self._text_partitions()
        safe_values = {name: _safe_partition_value(name) for name in string_cols}
        is_hashed = " OR ".join(
            ["false", *(f"{name} LIKE '{_DIGEST_PREFIX}%'" for name in string_cols)]
        )
        row_count, hashed_count = self._save(
            df.withColumns(safe_values), partition_cols, keep_others, is_hashed
        )
        if hashed_count:
            # Hashed partitions are rare, so a second write adds the full value column only to them.
            full_values_df = df.withColumns(
                {full_value(name): F.col(name) for name in string_cols} | safe_values
            )
            self._save(
                full_values_df.filter(is_hashed), partition_cols, keep_others=True
            )
        return row_count

    def _save(
        self,
        df: DataFrame,
        partition_cols: list[str],
        keep_others: bool,
        count_condition: str = "false",
    ) -> tuple[int, int]:
        """Write `df` and return the total row count and the count matching `count_condition`."""
        if partition_cols:
            # Rebalance to write one file per small partition and split large ones across tasks.
            df = df.hint("rebalance", *partition_cols)
        observation = Observation()
        metrics = F.expr("count(1) AS rows"), F.expr(
            f"count_if({count_condition}) AS noted"
        )
        writer = df.observe(observation, *metrics).write.partitionBy(partition_cols)
        writer.option("partitionOverwriteMode", "dynamic" if keep_others else "static")
        with tuned(df.sparkSession, _WRITE_SETTINGS if partition_cols else {}):
            writer.save(
                self.location.uri,
                self.format,
                "overwrite",
                **_FORMAT_OPTIONS[self.format],
            )
        return observation.get["rows"], observation.get["noted"]


def _safe_partition_value(partition_col: str) -> Column:
    """Return the partition value, or its hash if it may be an invalid directory name once escaped."""
    value = F.col(partition_col)
    max_bytes = (_MAX_FOLDER_NAME_BYTES - len(partition_col) - 1) // 3
    is_safe = F.octet_length(value).between(1, max_bytes) & ~value.contains("\0")
    return F.when(is_safe, value).otherwise(
        F.concat(F.lit(_DIGEST_PREFIX), F.sha2(value, 256))
    )

"""Streaming jobs that process whole files from object tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.lake import SILVER, Lake
from cartilha.model import KEY, NAME, SRC_FILE, STATE
from cartilha.operators.cleaning import CleaningRules, clean
from cartilha.operators.columns import union_all
from cartilha.operators.keys import keep_latest_per_key
from cartilha.plans.bronze import with_destinations
from cartilha.runtime import scratch_scope, stage, utc_now
from cartilha.sources.feed_files import FeedScan, measure_position, column_position
from cartilha.sources.manifest import get_manifest_table, build_manifest_records
from cartilha.sources.objects import copy_objects
from cartilha.sources.table import Table
from cartilha.streaming.job import AppendTable, StreamJob

_CLEANED_SCHEMA = (
    "feed string, path string, co_municipio string, ano int, no_municipio string, uf string, "
    "measure_value double"
)


def bronze_ingestion(files: DataFrame, lake: Lake) -> StreamJob:
    """Copy incoming files into Bronze, keeping the latest version for each destination.

    The manifest tracks the stored version, so file contents never enter the streaming state.
    It is updated after the copies, so a batch replayed before the update copies the same files.
    Failed copies are recorded and retried on every batch and at every startup.
    """
    files, manifest, failures = (
        with_destinations(files),
        get_manifest_table(lake),
        get_failed_copies_table(lake),
    )

    def ingest(*batches: DataFrame) -> None:
        manifest.table.recover()
        failures.recover()
        manifest_version = F.struct("modified_at", F.col("source_path").alias("path"))
        stored_df = manifest.read().select(
            "destination", manifest_version.alias("stored"), "tamanho_bytes"
        )
        pending_df = union_all([*batches, failures.read_or_empty(files.schema)])
        incoming_version = F.struct("modified_at", "path")
        stored_version = F.col("stored")
        was_rewritten = (incoming_version == stored_version) & (
            F.col("size") != F.col("tamanho_bytes")
        )
        to_copy_df = (
            keep_latest_per_key(pending_df, ["destination"], ["modified_at", "path"])
            .join(stored_df, "destination", "left")
            .filter(
                stored_version.isNull()
                | (incoming_version > stored_version)
                | was_rewritten
            )
            .select(files.columns)
        )
        with scratch_scope(lake.spark):
            copied_df = stage(copy_objects(to_copy_df, lake.root, "destination"))
            errors_df = copied_df.dropna(subset="error").select("path", "error")
            has_failures = failures.has_files() or not errors_df.isEmpty()
            failed_df = (
                stage(to_copy_df.join(errors_df, "path")) if has_failures else None
            )
            manifest.upsert(
                build_manifest_records(
                    copied_df.filter("error IS NULL"), lake, utc_now()
                )
            )
            if has_failures:
                failures.rewrite(failed_df)

    def retry_failed_copies() -> None:
        if not failures.read_or_empty(files.schema).isEmpty():
            ingest()

    return StreamJob(
        "bronze_ingestion",
        lake,
        files,
        lambda batch_df, _: ingest(batch_df),
        manifest,
        resume=retry_failed_copies,
    )


def file_cleaning(lake_objects: DataFrame, lake: Lake) -> StreamJob:
    """Clean each feed file on arrival. Files are cleaned independently, so the job is stateless."""
    table = AppendTable(
        lake.root / f"{SILVER}arquivos_limpos", StructType.fromDDL(_CLEANED_SCHEMA)
    )
    rejects = get_rejected_files_table(lake)
    scope = ("feed", SRC_FILE)
    rules = CleaningRules(
        ["measure_value"], [NAME, STATE], scope, null_is_missing=False
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        positions = {name: column_position(name) for name in (*KEY, NAME, STATE)}
        positions["measure_value"] = measure_position()
        with scratch_scope(lake.spark):
            scan = FeedScan.of(batch_df)
            rejects.append(scan.broken(), batch_id)
            cleaned_df = clean(scan.lines(positions), rules, scan.sizes())
            cleaned_df = cleaned_df.withColumnRenamed(SRC_FILE, "path").select(
                table.schema.names
            )
            table.append(cleaned_df, batch_id)

    return StreamJob("file_cleaning", lake, lake_objects, write_batch, table)


def get_failed_copies_table(lake: Lake) -> Table:
    """Return the table of files that the ingestion stream failed to copy, each with its `error`."""
    return lake.report("stream_failed_copies")


def get_rejected_files_table(lake: Lake) -> AppendTable:
    """Return the table of invalid files skipped by the cleaning stream."""
    schema = StructType.fromDDL("path string, feed string, status string")
    return AppendTable(lake.report("stream_broken_files").location, schema)

"""Bronze: raw files, stored byte for byte as `bronze/FOLDER/FILE`.

Files whose destination paths collide are all skipped, since none takes precedence.
The landing and ingestion jobs are both idempotent.
"""

import logging
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions import paths
from cartilha.lake import BRONZE, Lake
from cartilha.location import Location
from cartilha.operators.columns import union_all
from cartilha.operators.keys import flag_duplicate_keys, lookup
from cartilha.plans.reports import write_report
from cartilha.runtime import checkpoint, stage, utc_now
from cartilha.sources import archives as zips
from cartilha.sources import objects
from cartilha.sources.manifest import (
    get_manifest_table,
    build_manifest_records,
    parse_sidecar_records,
)

log = logging.getLogger(__name__)

INGESTED_TYPES = (".csv", ".xlsx")

LANDED = "LANDED"
UNREADABLE = "UNREADABLE"
COLLISION = "COLLISION"
FAILED = "FAILED"
NEW = "NEW"
REPLACED = "REPLACED"
UNCHANGED = "UNCHANGED"


def run_landing(lake: Lake, download_folder: str) -> DataFrame:
    """Extract a folder's ZIPs into Bronze.

    Each archive's feed name is its parent folder, falling back to its own name.
    """
    archives = objects.filter_by_path(
        objects.list_objects(_require_folder(lake, download_folder)), "", ".zip"
    )
    folder = F.nullif(paths.parent_name("path"), F.lit(""))
    feed_name = F.coalesce(folder, F.regexp_replace("path", r"\.zip\z", ""))
    return land_archives(
        archives.withColumns({"archive_id": F.col("path"), "fonte": feed_name}), lake
    )


def run_ingestion(lake: Lake, drop_folder: str) -> DataFrame:
    """Recursively ingest the CSV and Excel files in a folder."""
    return ingest_files(objects.list_objects(_require_folder(lake, drop_folder)), lake)


def run_reconciliation(lake: Lake) -> DataFrame:
    """Reconcile Bronze with its manifest, falling back to sidecar records for unlisted paths."""
    bronze_objects = objects.list_objects(lake.root, BRONZE)
    manifest_records = (
        get_manifest_table(lake)
        .read()
        .select(
            F.replace("destination", F.lit("//"), F.lit("/")).alias("path"),
            F.col("tamanho_bytes").alias("recorded_bytes"),
            "ingestao_timestamp",
        )
    )
    sidecar_records = parse_sidecar_records(bronze_objects).join(
        manifest_records, "path", "left_anti"
    )
    return write_report(
        reconcile(bronze_objects, manifest_records.unionByName(sidecar_records)),
        lake,
        "reconciliation",
    )


def land_archives(archives: DataFrame, lake: Lake) -> DataFrame:
    """Extract archives into Bronze and report the status of each member.

    Expects `archive_id`, `fonte`, `size` and a body column. Folders inside an archive are
    flattened. Nothing is extracted from a corrupt archive.
    """
    archives = archives.select(
        "archive_id", "fonte", "size", objects.get_body_column(archives)
    )
    destination = _destination_path(F.col("fonte"), paths.base_name("member_name"))
    members = zips.list_members(archives).withColumn("destination", destination)
    status = (
        F.when(F.col("member_index").isNull(), UNREADABLE)
        .when(F.col("collides"), COLLISION)
        .otherwise(LANDED)
    )
    flagged_df = flag_duplicate_keys(members, ["destination"], "collides")
    extraction_plan = checkpoint(flagged_df.withColumn("status", status))

    to_extract = extraction_plan.filter(F.col("status") == LANDED)
    failures = checkpoint(zips.extract_members(archives, to_extract, lake.root))
    failures = failures.withColumnRenamed("error", "failure")
    report = lookup(extraction_plan, failures, ["archive_id", "member_index"]).select(
        "archive_id",
        "fonte",
        "member_name",
        "destination",
        F.col("size").alias("tamanho_bytes"),
        "sha256",
        F.when(F.col("failure").isNull(), F.col("status"))
        .otherwise(FAILED)
        .alias("status"),
        F.coalesce("error", "failure").alias("error"),
    )
    return write_report(report, lake, "archive_landing")


def ingest_files(
    files: DataFrame, lake: Lake, ingested_at: datetime | None = None
) -> DataFrame:
    """Copy an object table's new and changed files, update the manifest and report on every file.

    The copy plan is derived from paths, sizes and checksums, and materialized before copying
    starts, so a retried task cannot mistake its own earlier output for a pre-existing file.
    """
    files = with_destinations(files)
    candidates = flag_duplicate_keys(
        objects.drop_content(files), ["destination"], "collides"
    )
    outcome = (
        F.when(F.col("collides"), COLLISION)
        .when(F.col("previous_bytes").isNull(), NEW)
        .when(F.col("same_sha256").isNotNull(), UNCHANGED)
        .otherwise(REPLACED)
    )
    comparison_df = objects.compare_with_stored(
        candidates, lake.root, "destination", skip="collides"
    )
    copy_plan = stage(comparison_df.withColumn("outcome", outcome))

    needs_copy = F.col("outcome").isin(NEW, REPLACED)
    to_copy = copy_plan.filter(needs_copy)
    if "content" in files.columns:
        to_copy = files.select("path", "content").join(to_copy, "path")
    copied_df = objects.copy_objects(to_copy, lake.root, "destination")
    skipped_df = copy_plan.filter(~needs_copy).withColumn(
        "sha256", F.col("same_sha256")
    )
    results = stage(union_all([copied_df, skipped_df]))
    report = results.select(
        "path",
        "destination",
        F.when(F.col("error").isNull(), F.col("outcome"))
        .otherwise(FAILED)
        .alias("outcome"),
        F.col("size").alias("tamanho_bytes"),
        "previous_bytes",
        "error",
    )
    if results.isEmpty():
        log.warning("There are no %s files to ingest", " or ".join(INGESTED_TYPES))
        return report

    manifest = get_manifest_table(lake)
    manifest.table.recover()
    stored_df = results.filter(
        (F.col("outcome") != COLLISION) & F.col("error").isNull()
    )
    records = build_manifest_records(stored_df, lake, ingested_at or utc_now())
    manifest.upsert(
        records.join(manifest.read(), ["destination", "sha256"], "left_anti")
    )
    return write_report(report, lake, "ingestion", "outcome")


def with_destinations(files: DataFrame) -> DataFrame:
    """Select supported files and add `fonte` (folder), `arquivo` (file name) and `destination`."""
    feed_name = paths.parent_name("path")
    file_name = paths.base_name("path")
    return objects.filter_by_path(files, "", *INGESTED_TYPES).withColumns(
        {
            "fonte": feed_name,
            "arquivo": file_name,
            "destination": _destination_path(feed_name, file_name),
        }
    )


def filter_data_files(lake_objects: DataFrame) -> DataFrame:
    """Return the Bronze objects, excluding JSON sidecar files."""
    return objects.filter_by_path(lake_objects, BRONZE).filter(
        ~F.col("path").endswith(".json")
    )


def reconcile(lake_objects: DataFrame, records: DataFrame) -> DataFrame:
    """Join Bronze objects to ingestion records and assign each path a `status`."""
    bronze_objects = objects.filter_by_path(lake_objects, BRONZE).select(
        "path", F.col("size").alias("actual_bytes")
    )
    status = (
        F.when(F.col("actual_bytes").isNull(), "NO_OBJECT")
        .when(F.col("described").isNull(), "NO_RECORD")
        .when(F.col("recorded_bytes").isNull(), "BAD_RECORD")
        .when(F.col("recorded_bytes") != F.col("actual_bytes"), "SIZE_DIFFERS")
        .otherwise("OK")
    )
    return (
        bronze_objects.join(
            records.withColumn("described", F.lit(True)), "path", "full"
        )
        .filter(F.col("described") | ~F.col("path").endswith(".json"))
        .withColumn("status", status)
        .drop("described")
    )


def restore_objects(lake_objects: DataFrame, lake: Lake) -> None:
    """Write an object table as files under the lake root, as when restoring a backup."""
    files = lake_objects.select("path", objects.get_body_column(lake_objects))
    error = (
        objects.copy_objects(files, lake.root, "path").agg(F.min("error")).first()[0]
    )
    if error:
        raise OSError(f"Not every object could be restored to {lake.root}: {error}")


def _destination_path(feed_name: Column, file_name: Column) -> Column:
    return F.concat(F.lit(BRONZE), feed_name, F.lit("/"), file_name)


def _require_folder(lake: Lake, folder: str) -> Location:
    location = Location.of(lake.spark, folder)
    if not location.exists():
        raise FileNotFoundError(f"There is no folder {location}")
    return location

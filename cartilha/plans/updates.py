"""Incremental load: propagate only new and modified files to Silver and Gold.

State is kept in two tables under `cleaned/`: each file's cleaned lines, and a ledger of processed
file versions. The ledger is written last and every earlier step is idempotent, so an interrupted
run is completed by the next one.
"""

import logging
from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.lake import BRONZE, Lake
from cartilha.model import FEEDS, KEY, PROCESSED_AT, SRC_FILE, YEAR
from cartilha.operators.cleaning import VALID
from cartilha.operators.columns import has_columns, union_all
from cartilha.operators.integrate import find_skewed_keys
from cartilha.plans import bronze, gold, silver
from cartilha.plans.silver import SOURCE_FILE_COLUMNS, SilverOptions
from cartilha.runtime import scratch_scope, stage, tuned, utc_now
from cartilha.sources.feed_files import UNROUTED, FeedScan, column_uses, route_files
from cartilha.sources.keyed_table import BUCKET, with_bucket
from cartilha.sources.objects import list_objects
from cartilha.sources.table import Table

log = logging.getLogger(__name__)

_FILE_VERSION_COLUMNS = ["path", "size", "modified_at"]
_LEDGER_SCHEMA = (
    "path string, size bigint, modified_at timestamp, feed string, problem string, "
    "names array<string>, text_extras array<string>"
)

# Spark's default file open cost is 4 MB. With one file per partition, that packs files into tasks
# by count rather than by size, so the largest files all end up in the same task.
_SCAN_SETTINGS = {"spark.sql.files.openCostInBytes": "64kb"}


def run(lake: Lake, drop_folder: str) -> DataFrame:
    """Ingest a drop folder, update Silver and Gold, and return the ingestion report."""
    report = bronze.run_ingestion(lake, drop_folder)
    catch_up(lake)
    return report


def apply_files(files: DataFrame, lake: Lake) -> DataFrame:
    """Ingest an object table's files, update Silver and Gold, and return the ingestion report."""
    report = bronze.ingest_files(files, lake)
    catch_up(lake)
    return report


def catch_up(lake: Lake, processed_at: datetime | None = None) -> int:
    """Update Silver and Gold to match a full rebuild from Bronze; return the changed file count.

    Only new and modified files are parsed, and only partitions with affected keys are rewritten.
    Rows from files that were replaced, became broken or were removed are deleted.
    """
    ledger = lake.table("cleaned/files")
    ledger.recover()
    with scratch_scope(lake.spark), tuned(lake.spark, _SCAN_SETTINGS):
        routed_files = route_files(list_objects(lake.root, BRONZE))
        bronze_files = routed_files.filter(F.col("feed") != UNROUTED).drop("feed")
        processed_files = ledger.read_or_empty(_LEDGER_SCHEMA)
        pending_files = stage(
            bronze_files.join(processed_files, _FILE_VERSION_COLUMNS, "anti")
        )
        stale_files = processed_files.join(bronze_files, _FILE_VERSION_COLUMNS, "anti")
        changed_paths = stage(
            pending_files.select("path").union(stale_files.select("path")).distinct()
        )
        if not (changed_count := changed_paths.count()):
            log.info("No feed file has changed")
            return 0

        scan = FeedScan.of(pending_files)
        scanned_files = scan.files().join(
            pending_files.select(_FILE_VERSION_COLUMNS), "path"
        )
        files = stage(
            processed_files.join(changed_paths, "path", "anti").unionByName(
                scanned_files
            )
        )
        broken_files = files.dropna(subset="problem").withColumnRenamed(
            "problem", "status"
        )
        silver.report_broken_files(broken_files, lake)

        # Silver is not loaded until each feed has a usable file; then the full backlog is loaded.
        is_incremental = len(column_uses(processed_files)) == len(FEEDS)
        lines_table = _lines_by_feed(lake)
        new_lines = with_bucket(
            _clean_scanned_lines(scan, processed_at or utc_now()),
            [SRC_FILE],
            lines_table,
        )
        new_lines = stage(new_lines) if is_incremental else new_lines
        lines_table.merge(new_lines, changed_paths.toDF(SRC_FILE))
        all_lines = lines_table.read_or_empty(new_lines.schema)
        _update_silver(
            lake, all_lines, new_lines if is_incremental else None, changed_paths, files
        )
        if not lake.silver.read_or_empty().isEmpty():
            gold.run(lake)
        ledger.rewrite(files)
    log.info("Applied %d new, changed or removed feed files", changed_count)
    return changed_count


def _lines_by_feed(lake: Lake) -> Table:
    """Return the cleaned lines table, partitioned by feed so each join side scans only its feed.

    An existing table that is not partitioned by feed is migrated first.
    """
    legacy_table = lake.table("cleaned/lines", {YEAR: "int", BUCKET: "int"})
    table = replace(
        legacy_table, partitions={"feed": "string", **legacy_table.partitions}
    )
    if not table.location.holds("feed=*"):
        legacy_table.recover()
        if legacy_table.location.holds(f"{YEAR}=*/{BUCKET}=*"):
            table.publish(legacy_table.read())
    return table


def _clean_scanned_lines(scan: FeedScan, processed_at: datetime) -> DataFrame:
    lines = union_all(
        silver.clean_and_flag_files(scan, feed, SilverOptions())
        .filter(F.col(VALID))
        .withColumns({"feed": F.lit(feed.name), PROCESSED_AT: F.lit(processed_at)})
        for feed in FEEDS
    )
    return lines.drop(VALID)


def _update_silver(
    lake: Lake,
    lines: DataFrame,
    new_lines: DataFrame | None,
    changed_paths: DataFrame,
    files: DataFrame,
) -> None:
    """Recompute the join for keys in `new_lines` and Silver keys sourced from `changed_paths`.

    If `new_lines` is None, all lines are treated as new.
    """
    table = lake.silver
    column_types = column_uses(files)
    table.recover()
    existing, keys = table.read_or_empty(), (
        lines if new_lines is None else new_lines
    ).select(*KEY)
    has_lineage = has_columns(existing, SOURCE_FILE_COLUMNS.values())
    if len(column_types) < len(FEEDS):
        log.warning("Silver takes no rows while a feed has no usable file")
        if has_lineage:
            source_files = existing.select(*SOURCE_FILE_COLUMNS.values()).dropna(
                how="all"
            )
            table.merge(stage(existing.limit(0)), stage(source_files.distinct()))
        return

    if has_lineage:
        lineage = existing.select(
            *KEY, F.explode(F.array(*SOURCE_FILE_COLUMNS.values())).alias("path")
        )
        keys = keys.union(lineage.join(changed_paths, "path", "semi").select(*KEY))
    keys = stage(keys.distinct()) if table.has_files() else keys
    feed_dfs = {feed: lines.filter(F.col("feed") == feed.name) for feed in FEEDS}
    skewed_keys = find_skewed_keys(*feed_dfs.values())
    if new_lines is not None:
        feed_dfs = {
            feed: df.join(keys, list(KEY), "semi") for feed, df in feed_dfs.items()
        }
    table.merge(
        silver.join_cleaned_feeds(feed_dfs, column_types, skewed_keys, SilverOptions()),
        keys,
    )

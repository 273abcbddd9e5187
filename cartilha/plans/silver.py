"""Silver layer: clean and join both feeds, with one row per indicator-target pair for each key."""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartilha.functions import cells
from cartilha.functions.names import make_unique_name
from cartilha.functions.sql import literal, quoted
from cartilha.lake import BRONZE, Lake
from cartilha.model import (
    FEEDS,
    INDICATORS,
    KEY,
    LINE,
    NAME,
    PROCESSED_AT,
    RATE,
    SILVER_COLUMNS,
    SRC_FILE,
    STATE,
    TARGETS,
    Feed,
)
from cartilha.operators import cleaning
from cartilha.operators.cleaning import CleaningRules, LineCounts
from cartilha.operators.columns import select_existing, union_all
from cartilha.operators.impute import missing_flag_name
from cartilha.operators.integrate import (
    find_skewed_keys,
    join_feeds,
    salt_skewed_keys,
    profile_feeds,
    with_target_gap,
)
from cartilha.operators.keys import keep_latest_per_key, lookup
from cartilha.plans import quality
from cartilha.plans.reports import write_report
from cartilha.runtime import (
    checkpoint,
    run_concurrently,
    scratch_scope,
    stage,
    tuned,
    utc_now,
)
from cartilha.sources.feed_files import (
    EXTRA_NUMBERS,
    EXTRA_TEXTS,
    ColumnTypeFlags,
    FeedScan,
    column_uses,
    column_position,
)
from cartilha.sources.objects import list_objects

log = logging.getLogger(__name__)

UPDATED = "UPDATED"
INSERTED = "INSERTED"

# Optional lineage columns that record a row's source file in each feed.
SOURCE_FILE_COLUMNS = {INDICATORS: "indicator_file", TARGETS: "target_file"}

# Names that are already used or invalid in Silver. Extra feed columns with these names are renamed.
_RESERVED_COLUMNS = {
    *SILVER_COLUMNS,
    *LINE,
    *SOURCE_FILE_COLUMNS.values(),
    "",
    PROCESSED_AT,
}
_RESERVED_COLUMNS |= {PROCESSED_AT + feed.suffix for feed in FEEDS}

# AQE would prune a feed with no valid rows from the plan, dropping its observed metrics too.
_DISABLE_EMPTY_PROPAGATION = {
    "spark.sql.adaptive.optimizer.excludedRules": (
        "org.apache.spark.sql.execution.adaptive.AQEPropagateEmptyRelation"
    )
}


@dataclass(frozen=True)
class SilverOptions:
    """Options that override the default cleaning behavior.

    whole_feed: deduplicate and impute across all files of a feed, with later files taking
        precedence. Columns absent from a file are treated as missing values, each loaded key ends
        up unique across the table, and the Silver quality checks are run and reported.
    decimal_comma: accept a decimal comma, as in `85,5`, in rates and targets.
    unknown_is_miss: whether a row without a rate or target counts as below target.
    """

    whole_feed: bool = False
    decimal_comma: bool = False
    unknown_is_miss: bool = True


@dataclass(frozen=True)
class CleanedFeed:
    rows: DataFrame
    duplicates_removed: int
    invalid_removed: int
    is_validated: bool = True


@dataclass(frozen=True)
class SilverLoadResult:
    rows_written: int = 0
    duplicates_removed: int = 0
    invalid_removed: int = 0


def run(lake: Lake, options: SilverOptions | None = None) -> SilverLoadResult:
    """Build Silver from the lake's Bronze layer."""
    return load_files(list_objects(lake.root, BRONZE), lake, options)


def load_files(
    lake_objects: DataFrame,
    lake: Lake,
    options: SilverOptions | None = None,
    processed_at: datetime | None = None,
) -> SilverLoadResult:
    """Clean and join the feed files in an object table, overwriting the affected partitions.

    Broken files are reported and skipped. Silver is only written if each feed has a usable file.
    """
    with scratch_scope(lake.spark):
        scan = FeedScan.of(lake_objects)
        return _load_scan(
            scan, lake, options or SilverOptions(), processed_at or utc_now()
        )


def scan_and_report(lake_objects: DataFrame, lake: Lake) -> FeedScan:
    """Parse the feed files and write a report of the broken ones to the lake."""
    scan = FeedScan.of(lake_objects)
    report_broken_files(scan.broken(), lake)
    return scan


def report_broken_files(broken: DataFrame, lake: Lake) -> None:
    write_report(broken.select("path", "feed", "status"), lake, "broken_files")


def clean_feed(
    lines: DataFrame,
    rules: CleaningRules,
    feed: Feed,
    lake: Lake,
    processed_at: datetime | None = None,
    lines_per_file: DataFrame | None = None,
) -> CleanedFeed:
    """Clean a feed's lines, add the processing timestamp, and write a per-file audit report."""
    lines_per_file = (
        lines.groupBy(SRC_FILE).count() if lines_per_file is None else lines_per_file
    )
    audit_columns = [cleaning.VALID, missing_flag_name(feed.measure)]
    flagged = stage(
        cleaning.clean_with_audit_columns(lines, rules, lines_per_file).select(
            *rules.columns, *audit_columns
        )
    )

    observation = Observation()
    audit = cleaning.audit(flagged, lines_per_file, feed.measure)
    audit = audit.observe(
        observation, F.sum("duplicates_removed"), F.sum("invalid_removed")
    )
    lake.report(f"cleaning_{feed.name}").write(audit)
    duplicate_count, invalid_count = (total or 0 for total in observation.get.values())
    log.info(
        "%s: removed %d duplicates and %d invalid keys",
        feed.name,
        duplicate_count,
        invalid_count,
    )
    timestamp = F.lit(processed_at or utc_now())
    rows = cleaning.select_valid_rows(flagged, rules).withColumn(
        PROCESSED_AT, timestamp
    )
    return CleanedFeed(rows, duplicate_count, invalid_count)


def clean_both_feeds(
    indicator_lines: DataFrame,
    target_lines: DataFrame,
    texts: tuple[str, ...] = (NAME, STATE),
) -> tuple[DataFrame, DataFrame]:
    """Clean each feed per file and salt skewed keys, keeping its measure and any `texts` columns."""
    indicator_counts, target_counts, may_be_skewed = profile_feeds(
        indicator_lines, target_lines
    )

    def clean(lines: DataFrame, feed: Feed, line_counts: LineCounts) -> DataFrame:
        rules = CleaningRules(
            [feed.measure], [name for name in texts if name in lines.columns]
        )
        return cleaning.select_valid_rows(
            cleaning.clean_with_audit_columns(lines, rules, extent=line_counts), rules
        )

    tasks = [
        lambda: clean(indicator_lines, INDICATORS, indicator_counts),
        lambda: clean(target_lines, TARGETS, target_counts),
        lambda: (
            find_skewed_keys(indicator_lines, target_lines) if may_be_skewed else None
        ),
    ]
    return salt_skewed_keys(
        *run_concurrently(indicator_lines.sparkSession, call, tasks)
    )


def build_silver_rows(indicator_lines: DataFrame, target_lines: DataFrame) -> DataFrame:
    """Build Silver rows from two feeds that are already parsed into lines of raw values."""
    indicators, targets = clean_both_feeds(indicator_lines, target_lines)
    rows = with_target_gap(join_feeds(indicators.drop(*LINE), targets.drop(*LINE)))
    return select_existing(rows, SILVER_COLUMNS)


def get_latest_rate_updates(indicator_lines: DataFrame) -> DataFrame:
    """Return the rate, name and state from each valid key's latest line with a numeric rate."""
    lines = cleaning.filter_valid_keys(indicator_lines).withColumn(
        RATE, cells.number(RATE)
    )
    latest = keep_latest_per_key(
        lines.dropna(subset=[RATE]).select(*KEY, *LINE, RATE, NAME, STATE), KEY, LINE
    )
    return latest.select(
        *KEY, RATE, *[cells.fill_not_reported(c).alias(c) for c in (NAME, STATE)]
    )


def upsert_rates(
    changes: DataFrame,
    lake: Lake,
    schema: StructType | None = None,
    unknown_is_miss: bool = True,
) -> DataFrame:
    """Upsert one rate per key into Silver and return each key's `outcome`.

    Matched rows get the new rate and keep their other values; unmatched keys are inserted.
    Only the affected partitions are rewritten. Passing the table's full `schema` skips schema
    inference across its files and supports a table that has no files yet.
    """
    table = lake.silver
    table.recover()
    if schema is None and table.is_partitioned():
        changes = table.conform(changes)
    silver = table.read() if schema is None else table.read_or_empty(schema)
    partition_columns = [name for name in table.partitions if name in silver.columns]
    changes = checkpoint(select_existing(changes, silver.columns))

    key_partitions = silver.select(
        *dict.fromkeys([*KEY, *partition_columns])
    ).distinct()
    matched_keys = checkpoint(key_partitions.join(changes, list(KEY), "left_semi"))
    inserts = changes.join(matched_keys, list(KEY), "left_anti")
    new_rates = changes.select(*KEY, F.col(RATE).alias("rate:new"))

    if table.is_partitioned():
        silver = table.in_partitions_of(silver, union_all([matched_keys, inserts]))
    updated = lookup(silver, new_rates, KEY).withColumn(
        RATE, F.coalesce("rate:new", RATE)
    )
    merged = with_target_gap(
        union_all([updated.drop("rate:new"), inserts]), unknown_is_miss
    )
    rows_rewritten = table.rewrite(merged)
    log.info("Rewrote %d rows of %s", rows_rewritten, table.location)

    updates = matched_keys.select(*KEY).distinct().withColumn("outcome", F.lit(UPDATED))
    return updates.unionByName(inserts.select(*KEY, F.lit(INSERTED).alias("outcome")))


def clean_and_flag_files(
    scan: FeedScan, feed: Feed, options: SilverOptions
) -> DataFrame:
    """Clean a feed's usable files and add the `cleaning.VALID` flag without dropping invalid rows.

    An extra column is treated as numeric in files where it is numeric, and as text elsewhere.
    """
    rules = CleaningRules(
        [feed.measure],
        [NAME, STATE],
        scope=() if options.whole_feed else (SRC_FILE,),
        decimal_comma=options.decimal_comma,
        null_is_missing=options.whole_feed,
        number_map=EXTRA_NUMBERS,
        carried=[EXTRA_TEXTS],
    )
    scan = scan.only(feed.name)
    lines = scan.lines_with_extras(
        {name: column_position(name) for name in feed.known_columns}
    )
    flagged = cleaning.clean_with_audit_columns(
        lines, rules, scan.sizes(), scan.extent(feed.name)
    )
    return flagged.select(*rules.columns, cleaning.VALID)


def join_cleaned_feeds(
    cleaned_feeds: dict[Feed, DataFrame],
    column_types: dict[str, dict[str, ColumnTypeFlags]],
    skewed_keys: DataFrame | None,
    options: SilverOptions,
) -> DataFrame:
    """Join both feeds' valid, timestamped rows into Silver rows with `SOURCE_FILE_COLUMNS`."""
    feed_dfs = [
        _expand_extra_columns(cleaned_feeds[feed], column_types[feed.name], feed)
        for feed in FEEDS
    ]
    indicators, targets = (
        df.withColumnRenamed(SRC_FILE, SOURCE_FILE_COLUMNS[feed])
        for feed, df in zip(
            FEEDS, salt_skewed_keys(*feed_dfs, skewed_keys), strict=True
        )
    )
    return with_target_gap(join_feeds(indicators, targets), options.unknown_is_miss)


def _load_scan(
    scan: FeedScan, lake: Lake, options: SilverOptions, processed_at: datetime
) -> SilverLoadResult:
    # Observe row counts during the write to avoid materializing the feeds a second time.
    observations = {feed: Observation() for feed in FEEDS}

    def clean(feed: Feed) -> DataFrame:
        counts = F.expr("count(1) AS kept"), F.count_if(cleaning.VALID).alias("valid")
        rows = clean_and_flag_files(scan, feed, options).observe(
            observations[feed], *counts
        )
        return rows.filter(F.col(cleaning.VALID)).withColumn(
            PROCESSED_AT, F.lit(processed_at)
        )

    def detect_skew() -> DataFrame | None:
        keys = scan.lines({name: column_position(name) for name in KEY})
        return find_skewed_keys(
            *[keys.filter(F.col("feed") == feed.name) for feed in FEEDS]
        )

    tasks = [
        partial(report_broken_files, scan.broken(), lake),
        partial(column_uses, scan.files()),
        lambda: None if options.whole_feed else detect_skew(),
        *[partial(clean, feed) for feed in FEEDS],
    ]
    _, column_types, skewed_keys, *feed_dfs = run_concurrently(lake.spark, call, tasks)
    if missing_feeds := [feed.name for feed in FEEDS if feed.name not in column_types]:
        log.warning(
            "Silver was not written: no usable file of %s", " or ".join(missing_feeds)
        )
        return SilverLoadResult()

    cleaned_feeds = dict(zip(FEEDS, feed_dfs, strict=True))
    rows = join_cleaned_feeds(cleaned_feeds, column_types, skewed_keys, options).drop(
        *SOURCE_FILE_COLUMNS.values()
    )
    with tuned(lake.spark, _DISABLE_EMPTY_PROPAGATION):
        rows_written = (
            _write_unique_keys(rows, lake)
            if options.whole_feed
            else lake.silver.write(rows)
        )

    deduped_count, valid_count = (
        sum(obs.get[name] for obs in observations.values())
        for name in ("kept", "valid")
    )
    result = SilverLoadResult(
        rows_written,
        sum(scan.extent(feed.name).total for feed in FEEDS) - deduped_count,
        deduped_count - valid_count,
    )
    log.info("Loaded %s: %s", lake.silver.location, result)
    return result


def _write_unique_keys(rows: DataFrame, lake: Lake) -> int:
    """Write rows with unique keys, delete those keys from other states, and run quality checks."""
    table = lake.silver
    had_files = table.has_files()
    rows = stage(rows) if had_files else rows
    rows_written = table.write(rows)
    if had_files:
        join_keys = [*KEY, STATE]
        matched_keys = table.read().select(join_keys).join(rows, list(KEY), "left_semi")
        stale_keys = stage(
            lookup(matched_keys, rows.select(join_keys), join_keys, "left_anti")
        )
        if not stale_keys.isEmpty():
            table.merge(rows.limit(0), stale_keys)
    write_report(quality.check_silver(table.read_or_empty()), lake, "silver_checks")
    return rows_written


def _expand_extra_columns(
    rows: DataFrame, column_types: dict[str, ColumnTypeFlags], feed: Feed
) -> DataFrame:
    """Flatten the extra-column maps. A column is a double only if no file has text values in it."""
    extra_exprs = []
    used_names = _RESERVED_COLUMNS | set(column_types)
    for name, type_flags in column_types.items():
        if name in feed.known_columns:
            continue
        output_name = (
            make_unique_name(name, feed.suffix, used_names)
            if name in _RESERVED_COLUMNS
            else name
        )
        used_names.add(output_name)
        number_expr, text_expr = (
            f"{map_column}[{literal(name)}]"
            for map_column in (EXTRA_NUMBERS, EXTRA_TEXTS)
        )
        value_expr = (
            f"coalesce({text_expr}, string({number_expr}))"
            if type_flags.text
            else number_expr
        )
        extra_exprs.append(f"{value_expr} AS {quoted(output_name)}")
    return rows.selectExpr(SRC_FILE, *feed.known_columns, *extra_exprs, PROCESSED_AT)

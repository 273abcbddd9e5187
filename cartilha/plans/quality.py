"""Quality gate: data quality checks on all three layers, with an overall pass/fail result.

Every check runs even if others fail. The report has one row per check, with its `status` and
`observed` count.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartilha.functions import cells, paths
from cartilha.lake import BRONZE, Lake
from cartilha.model import CODE, KEY, RATE, STATE, TARGET, YEAR
from cartilha.operators import checks
from cartilha.operators.checks import FAIL, PASS, SKIP, Check, run_checks, check_status
from cartilha.operators.columns import union_all
from cartilha.operators.keys import flag_duplicate_keys
from cartilha.plans import gold
from cartilha.plans.bronze import filter_data_files
from cartilha.runtime import checkpoint, run_concurrently
from cartilha.sources.objects import list_objects

log = logging.getLogger(__name__)

# The gate spot-checks this many Bronze files; `summarize_bronze_folders` checks all of them.
SPOT_CHECK_FILE_COUNT = 3


@dataclass(frozen=True)
class Gate:
    """The stored report and check counts. Skipped checks do not affect the outcome."""

    report: DataFrame
    passed: int
    failed: int
    skipped: int

    @property
    def is_open(self) -> bool:
        return self.failed == 0


def run(lake: Lake) -> Gate:
    """Run the quality gate on the data stored in the lake."""
    return check_layers(
        list_objects(lake.root, BRONZE), lake.silver.read_or_empty(), lake
    )


def check_layers(lake_objects: DataFrame, silver: DataFrame, lake: Lake) -> Gate:
    """Check the given Bronze and Silver data and the lake's Gold tables, and write the report."""
    layer_results = {
        "bronze": check_bronze(lake_objects),
        "silver": check_silver(silver),
        "gold": check_gold(lake),
    }
    results = checkpoint(
        union_all(
            df.select(F.lit(layer).alias("layer"), "*")
            for layer, df in layer_results.items()
        )
    )
    totals = results.agg(
        *[F.count_if(F.col("status") == status) for status in (PASS, FAIL, SKIP)]
    )
    passed, failed, skipped = totals.first()
    summary_df = lake.spark.sql(
        "SELECT 'all', 'gate', ?, ?", [FAIL if failed else PASS, failed]
    )
    report = lake.report("quality").store(results.union(summary_df).coalesce(1))
    log.info("%d of %d checks passed, %d skipped", passed, passed + failed, skipped)
    return Gate(report, passed, failed, skipped)


def check_bronze(
    lake_objects: DataFrame, sample_size: int = SPOT_CHECK_FILE_COUNT
) -> DataFrame:
    """Check that Bronze has data files and that the first `sample_size` by path are non-empty."""
    files = filter_data_files(lake_objects).select("path", "size")
    file_count_df = files.agg(
        F.lit("has_files").alias("check_name"), F.count("*").alias("observed")
    )
    sample_files = files.orderBy("path").limit(sample_size)
    results = file_count_df.union(
        sample_files.select(F.concat(F.lit("has_bytes:"), "path"), "size")
    )
    return results.select(
        "check_name", check_status(F.col("observed") > 0).alias("status"), "observed"
    )


def silver_checks() -> list[Check]:
    return [
        checks.expect_unique("duplicate_keys", KEY),
        checks.expect_no_violations("invalid_codes", ~cells.is_valid_code(), [CODE]),
        checks.expect_not_null("null_code", CODE),
        checks.expect_not_null("null_year", YEAR),
        checks.expect_not_null("null_rate", RATE),
        checks.expect_between("rate_range", RATE, 0, 100),
        checks.expect_between("target_range", TARGET, 0, 100),
    ]


def check_silver(silver: DataFrame) -> DataFrame:
    return run_checks(silver, silver_checks())


def check_gold(lake: Lake) -> DataFrame:
    """Check that no dataset is empty, every row is ranked and the trend has at least two years."""
    extra_checks = {
        gold.RANKING: [checks.expect_not_null("unranked", gold.NATIONAL_RANK)],
        gold.STATE_TREND: [
            Check("trend_years", F.count_distinct(YEAR), [YEAR], at_least=2)
        ],
    }

    def check_dataset(dataset: gold.Dataset) -> DataFrame:
        stored_df = lake.gold(dataset.name).read_or_empty()
        return run_checks(
            stored_df, extra_checks.get(dataset, []), f"has_rows:{dataset.name}"
        )

    return union_all(run_concurrently(lake.spark, check_dataset, gold.DATASETS))


def summarize_bronze_folders(lake_objects: DataFrame) -> DataFrame:
    """Return the file count and total size of each Bronze folder, flagging any empty files."""
    is_empty = F.col("size") == 0
    files_by_folder = filter_data_files(lake_objects).groupBy(
        paths.parent_name("path").alias("fonte")
    )
    return files_by_folder.agg(
        F.count("*").alias("file_count"),
        F.sum("size").alias("total_bytes"),
        F.count_if(is_empty).alias("empty_files"),
        F.min(F.when(is_empty, F.col("path"))).alias("first_empty"),
        check_status(F.count_if(is_empty) == 0).alias("status"),
    )


def find_silver_violations(silver: DataFrame) -> DataFrame:
    """Return the rows that violate each Silver check, including all rows of a duplicate key."""
    flagged_df = flag_duplicate_keys(silver, KEY, "key:repeated")
    duplicate_check = checks.expect_no_violations(
        "duplicate_keys", F.col("key:repeated"), KEY
    )
    return checks.list_violations(flagged_df, [duplicate_check, *silver_checks()]).drop(
        "key:repeated"
    )


def check_silver_partitions(silver: DataFrame) -> DataFrame:
    """Run the Silver checks per year and state to identify partitions that need reloading."""
    metrics = {check.name: check.observed for check in silver_checks()}
    violation_counts = {
        "duplicate_keys": metrics["duplicate_keys"],
        "invalid_codes": metrics["invalid_codes"],
        "null_rates": metrics["null_rate"],
        "rates_out_of_range": metrics["rate_range"],
        "targets_out_of_range": metrics["target_range"],
    }
    partition_stats = silver.groupBy(YEAR, STATE).agg(
        F.count("*").alias("row_count"),
        *[count.alias(name) for name, count in violation_counts.items()],
    )
    is_valid = (F.greatest(*violation_counts) == 0) & F.col(YEAR).isNotNull()
    return partition_stats.withColumn("status", check_status(is_valid))

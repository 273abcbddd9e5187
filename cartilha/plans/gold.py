"""Gold: the four analytical datasets derived from Silver.

If Silver is missing columns, the datasets omit those columns or are empty instead of failing.
An empty dataset never replaces a published one. No dataset is replaced until all are written,
so a failed build leaves the previous versions intact.
"""

import logging
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.measures import target_status, round_two_decimals
from cartilha.lake import Lake
from cartilha.model import CODE, GAP, MET, RATE, SILVER_COLUMNS, STATE, YEAR
from cartilha.operators.columns import has_columns, select_existing
from cartilha.operators.integrate import backfill_target_gap
from cartilha.operators.keys import lookup
from cartilha.operators.ordering import descending_rank, compute_value_positions
from cartilha.operators.years import filter_latest_year, latest_year
from cartilha.runtime import checkpoint, run_concurrently

log = logging.getLogger(__name__)

NATIONAL_RANK = "ranking_nacional"
STATE_RANK = "ranking_estadual"
MEAN_RATE = "taxa_media"

_TREND_SCHEMA = (
    "uf string, ano int, taxa_media double, taxa_minima double, taxa_maxima double, "
    "qtd_municipios bigint, municipios_na_meta bigint"
)


def municipality_year(silver: DataFrame) -> DataFrame:
    """Return each row's rate, target, gap and target-met flag."""
    return select_existing(silver, SILVER_COLUMNS)


def state_trend(silver: DataFrame) -> DataFrame:
    """Aggregate rates, municipality counts and on-target row counts by state and year.

    Rates are summarized by unweighted mean, minimum and maximum. If the target-met column is
    absent, every row with a non-null code counts as on target.
    """
    if not has_columns(silver, (STATE, YEAR)):
        return silver.sparkSession.createDataFrame([], _TREND_SCHEMA).limit(0)
    on_target_count = F.count_if(MET) if MET in silver.columns else F.count(CODE)
    return (
        silver.dropna(subset=[STATE, YEAR])
        .groupBy(STATE, YEAR)
        .agg(
            *rate_aggregates(),
            F.count_distinct(CODE).alias("qtd_municipios"),
            on_target_count.alias("municipios_na_meta"),
        )
    )


def rate_aggregates() -> list[Column]:
    """Return the aggregate expressions for the published mean, minimum and maximum rates."""
    return [
        round_two_decimals(F.avg(RATE)).alias(MEAN_RATE),
        F.min(RATE).alias("taxa_minima"),
        F.max(RATE).alias("taxa_maxima"),
    ]


def target_comparison(silver: DataFrame, year: Column | None = None) -> DataFrame:
    """Return the latest year's rows, replacing the target-met flag with a status."""
    selected_df = select_existing(silver, SILVER_COLUMNS)
    if not has_columns(silver, (YEAR, MET)):
        return (
            selected_df.drop(MET)
            .withColumn("status", F.lit(None).cast("string"))
            .limit(0)
        )
    return (
        filter_latest_year(selected_df, year)
        .withColumn("status", target_status(F.col(MET)))
        .drop(MET)
    )


def municipality_ranking(silver: DataFrame, year: Column | None = None) -> DataFrame:
    """Rank the latest year's rows by rate, nationally and by state, keeping all columns."""
    if not has_columns(silver, (YEAR, RATE)):
        return silver.withColumn(NATIONAL_RANK, F.lit(None).cast("int")).limit(0)
    latest_df = filter_latest_year(silver.drop(NATIONAL_RANK, STATE_RANK), year)
    has_state = STATE in silver.columns

    # Compute both ranks from one table of counts by treating the nation as an extra group.
    state = F.col(STATE) if has_state else F.lit(None).cast("string")
    area_rates = latest_df.select(
        RATE, state.alias(STATE), F.explode(F.lit([True, False])).alias("nation")
    )
    area_rates = area_rates.withColumn(STATE, F.when(~F.col("nation"), F.col(STATE)))
    rank = descending_rank().cast("int")
    national_rank = F.max(F.when(F.col("nation"), rank)).over(Window.partitionBy(RATE))
    ranks = (
        compute_value_positions(area_rates, ["nation", STATE], RATE)
        .withColumns(
            {NATIONAL_RANK: national_rank, STATE_RANK: F.when(F.isnotnull(STATE), rank)}
        )
        .filter("NOT nation")
    )
    if not has_state:
        return lookup(latest_df, ranks.select(RATE, NATIONAL_RANK), [RATE])
    return lookup(
        latest_df, ranks.select(RATE, STATE, NATIONAL_RANK, STATE_RANK), [RATE, STATE]
    )


@dataclass(frozen=True)
class Dataset:
    """A Gold dataset's folder name, build function and sort columns."""

    name: str
    build: Callable[[DataFrame], DataFrame]
    order: Sequence[str] = ()

    def sort_keys(self, df: DataFrame) -> list[Column]:
        return [F.asc_nulls_last(name) for name in self.order if name in df.columns]


MUNICIPALITY_YEAR = Dataset("indicador_municipio_ano", municipality_year)
STATE_TREND = Dataset("evolucao_temporal_uf", state_trend, (STATE, YEAR))
TARGET_COMPARISON = Dataset("comparacao_meta_resultado", target_comparison, (GAP, CODE))
RANKING = Dataset("ranking_municipios", municipality_ranking, (NATIONAL_RANK, CODE))
DATASETS = (MUNICIPALITY_YEAR, STATE_TREND, TARGET_COMPARISON, RANKING)


def run(lake: Lake) -> dict[str, int]:
    """Publish Gold from the lake's Silver table."""
    lake.silver.recover()
    try:
        silver = lake.silver.read()
    except FileNotFoundError as error:
        raise FileNotFoundError(f"{error}; run the Silver job first") from error
    return publish(
        backfill_target_gap(silver), lake, _datasets_with_latest_year(silver, lake)
    )


def publish(
    silver: DataFrame, lake: Lake, datasets: Sequence[Dataset] = DATASETS
) -> dict[str, int]:
    """Overwrite each dataset and return row counts by name; 0 means the dataset was skipped."""
    with ExitStack() as stack:
        drafts = {
            dataset.name: stack.enter_context(lake.gold(dataset.name).draft())
            for dataset in datasets
        }

        def write_draft(dataset: Dataset) -> tuple[str, int]:
            df = dataset.build(silver)
            return dataset.name, drafts[dataset.name].write(df, dataset.sort_keys(df))

        try:
            row_counts = dict(run_concurrently(lake.spark, write_draft, datasets))
        except Exception:
            log.error("Gold could not be built; no published dataset was replaced")
            raise
        for name, count in row_counts.items():
            if count:
                lake.gold(name).install(drafts[name])
                log.info("Wrote %d rows to %s", count, lake.gold(name).location)
            else:
                log.warning(
                    "Skipped %s, which is empty; any earlier version stays", name
                )
    return row_counts


def refresh_state_trend(reloaded_df: DataFrame, lake: Lake) -> DataFrame:
    """Upsert the published state trend from reloaded Silver partitions, without reading others.

    `reloaded_df` must contain complete partitions. Returns the refreshed states and years.
    """
    table = lake.gold(STATE_TREND.name)
    join_keys = [STATE, YEAR]
    table.recover()
    updates = checkpoint(state_trend(reloaded_df))
    trend = (
        read_state_trend(lake)
        .join(updates, join_keys, "left_anti")
        .unionByName(updates)
    )
    table.publish(trend, STATE_TREND.sort_keys(trend))
    return updates.select(join_keys)


def read_state_trend(lake: Lake) -> DataFrame:
    """Read the published state trend, or return an empty DataFrame if it does not exist."""
    return lake.gold(STATE_TREND.name).read_or_empty(_TREND_SCHEMA)


def _datasets_with_latest_year(silver: DataFrame, lake: Lake) -> Sequence[Dataset]:
    """Return all datasets, resolving the latest year once with Silver's partitions as a hint."""
    if (YEAR, "int") not in silver.dtypes:
        return DATASETS
    partition_values = [
        path.name.partition("=")[2] for path in lake.silver.location.glob(f"{YEAR}=*")
    ]
    year = latest_year(
        silver,
        max(
            (int(value) for value in partition_values if value.isdecimal()),
            default=None,
        ),
    )
    single_year_datasets = (TARGET_COMPARISON, RANKING)
    return [
        (
            replace(dataset, build=partial(dataset.build, year=year))
            if dataset in single_year_datasets
            else dataset
        )
        for dataset in DATASETS
    ]

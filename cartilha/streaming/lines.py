"""Streaming jobs that process feed lines.

Lines may be duplicated, late or out of order. The latest line for a key is chosen by event time
(when it was sent), never by arrival time, so the final tables do not depend on batch boundaries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartilha.functions import cells
from cartilha.functions.measures import round_two_decimals, utc_date
from cartilha.lake import GOLD, SILVER, Lake
from cartilha.model import (
    GAP,
    KEY,
    LINE,
    NAME,
    RATE,
    SENT_AT,
    SILVER_COLUMNS,
    STATE,
    TARGET,
    YEAR,
)
from cartilha.operators.cleaning import parse_keys, filter_valid_keys
from cartilha.operators.columns import union_all
from cartilha.operators.integrate import with_target_gap
from cartilha.plans.gold import MEAN_RATE
from cartilha.runtime import scratch_scope, stage
from cartilha.sources.keyed_table import BUCKET, KeyedTable
from cartilha.streaming.arrivals import deduplicate_lines
from cartilha.streaming.job import AppendTable, StreamJob

_YEAR_PARTITIONS = {YEAR: "int"}
_YEAR_BUCKET_PARTITIONS = {YEAR: "int", BUCKET: "int"}


def latest_indicators(lines: DataFrame, lake: Lake) -> StreamJob:
    """Upsert the latest rate for each municipality and year."""
    latest_df = _get_latest_indicators(lines)
    table = _build_keyed_table(lake, "indicador_atual", latest_df)
    return _build_upsert_job("latest_indicators", lake, latest_df, table, aligned=True)


def integrated_feeds(
    indicator_lines: DataFrame, target_lines: DataFrame, lake: Lake
) -> StreamJob:
    """Upsert the latest rate for each key together with its latest target.

    The feeds are unioned and aggregated by key. Unlike a stream-stream join, this keeps one line
    per side in state and re-emits the row when either side changes.
    """
    indicators = filter_valid_keys(indicator_lines).select(
        *KEY, _build_version_struct(RATE, NAME, STATE)
    )
    targets = filter_valid_keys(target_lines).select(
        *KEY, _build_version_struct(TARGET).alias("target_line")
    )
    latest_df = (
        union_all([indicators, targets])
        .groupBy(*KEY)
        .agg(F.max("line").alias("line"), F.max("target_line").alias("target_line"))
        .filter("line IS NOT NULL")
        .select(*KEY, "line.*", f"target_line.{TARGET}")
    )
    integrated_df = with_target_gap(latest_df).select(*SILVER_COLUMNS)
    table = _build_keyed_table(lake, "integrado_atual", integrated_df)
    return _build_upsert_job(
        "integrated_feeds", lake, integrated_df, table, aligned=True
    )


def state_trend(lines: DataFrame, lake: Lake) -> StreamJob:
    """Maintain yearly aggregates by state over the latest rate for each key.

    A correction can retract a state's minimum or maximum rate, which a running aggregate cannot
    undo. The latest rates are therefore partitioned by year and bucket, with subtotals by state.
    Each batch re-aggregates only the affected buckets, then rebuilds the trend for their years from
    the subtotals. Overwriting a year also removes any state with no remaining municipalities.
    """
    latest_df = _get_latest_indicators(lines, [STATE]).select(*KEY, STATE, RATE)
    rates = _build_keyed_table(lake, "taxa_atual", latest_df)
    subtotals = lake.table("checkpoints/state_trend_subtotals", _YEAR_BUCKET_PARTITIONS)
    trend = lake.table(f"{GOLD}evolucao_atual_uf", _YEAR_PARTITIONS)

    def compute_subtotals(rates_df: DataFrame) -> DataFrame:
        return rates_df.groupBy(STATE, YEAR, BUCKET).agg(
            F.sum(RATE).alias("total"),
            F.count(RATE).alias("rated"),
            F.min(RATE).alias("lowest"),
            F.max(RATE).alias("highest"),
            F.count("*").alias("keys"),
        )

    def merge_subtotals(subtotals_df: DataFrame) -> DataFrame:
        return subtotals_df.groupBy(STATE, YEAR).agg(
            round_two_decimals(F.try_divide(F.sum("total"), F.sum("rated"))).alias(
                MEAN_RATE
            ),
            F.min("lowest").alias("taxa_minima"),
            F.max("highest").alias("taxa_maxima"),
            F.sum("keys").alias("qtd_municipios"),
        )

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with scratch_scope(lake.spark):
            changes_df = stage(batch_df)
            rates.upsert(changes_df)
            new_subtotals_df = compute_subtotals(rates.beside(changes_df))
            subtotals.write(new_subtotals_df)
            all_subtotals_df = subtotals.read_or_empty(new_subtotals_df.schema)
            trend.write(
                merge_subtotals(trend.in_partitions_of(all_subtotals_df, changes_df))
            )

    schema = merge_subtotals(
        compute_subtotals(latest_df.withColumn(BUCKET, F.lit(0)))
    ).schema
    table = KeyedTable(trend, (STATE, YEAR), schema)
    return StreamJob("state_trend", lake, latest_df, write_batch, table)


def below_target_alerts(lines: DataFrame, targets: DataFrame, lake: Lake) -> StreamJob:
    """Append an alert for each line below its key's target, given a table of one target per key."""
    targets = stage(targets.dropna(subset=[TARGET]))
    rates_df = deduplicate_lines(
        filter_valid_keys(lines)
        .select(
            *LINE,
            F.unix_micros(SENT_AT).alias(SENT_AT),
            *KEY,
            cells.number(RATE).alias(RATE),
        )
        .dropna(subset=[RATE])
    ).withColumn(SENT_AT, F.timestamp_micros(SENT_AT))

    def build_alerts(new_rates_df: DataFrame) -> DataFrame:
        joined_df = with_target_gap(new_rates_df.join(targets, list(KEY)))
        return joined_df.filter(F.col(RATE) < F.col(TARGET)).select(
            *rates_df.columns, TARGET, GAP
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Stateful streams run without adaptive query execution (AQE). Joining a staged copy of the
        # batch re-enables it, so a skewed municipality key is split across tasks.
        with scratch_scope(lake.spark):
            table.append(build_alerts(stage(batch_df)), batch_id)

    table = AppendTable(
        lake.gold("alertas_abaixo_da_meta").location, build_alerts(rates_df).schema
    )
    return StreamJob(
        "below_target_alerts", lake, rates_df, write_batch, table, output_mode="append"
    )


def daily_quality(lines: DataFrame, lake: Lake) -> StreamJob:
    """Maintain counts of lines and data quality defects by the UTC date the lines were sent."""
    checks = {
        "invalid_keys": ~cells.has_valid_key(),
        "missing_rates": cells.is_missing(RATE),
        "bad_rates": cells.is_malformed_number(RATE),
        "rates_out_of_range": ~cells.number(RATE).between(0, 100),
    }
    flags = [
        F.coalesce(condition, F.lit(False)).alias(name)
        for name, condition in checks.items()
    ]
    metrics_df = (
        deduplicate_lines(
            parse_keys(lines).select(*LINE, utc_date(SENT_AT).alias("sent_day"), *flags)
        )
        .groupBy("sent_day")
        .agg(
            F.count("*").alias("line_count"),
            *[F.count_if(name).alias(name) for name in checks],
        )
    )
    table = KeyedTable(lake.report("daily_quality"), ["sent_day"], metrics_df.schema)
    return _build_upsert_job("daily_quality", lake, metrics_df, table)


def _build_version_struct(measure: str, *text_columns: str) -> Column:
    """Pack a line into a struct ordered by event time, so that `max` selects the latest line."""
    cleaned = [cells.fill_not_reported(name).alias(name) for name in text_columns]
    return F.struct(
        SENT_AT, *LINE, *cleaned, cells.number(measure).alias(measure)
    ).alias("line")


def _get_latest_indicators(
    lines: DataFrame, text_columns: list[str] | None = None
) -> DataFrame:
    text_columns = text_columns or [NAME, STATE]
    return (
        filter_valid_keys(lines)
        .select(*KEY, _build_version_struct(RATE, *text_columns))
        .groupBy(*KEY)
        .agg(F.max("line").alias("line"))
        .select(
            *KEY, *[f"line.{name}" for name in (*text_columns, RATE, *LINE, SENT_AT)]
        )
    )


def _build_keyed_table(lake: Lake, name: str, df: DataFrame) -> KeyedTable:
    return KeyedTable(
        lake.table(f"{SILVER}{name}", _YEAR_BUCKET_PARTITIONS), KEY, df.schema
    )


def _build_upsert_job(
    name: str, lake: Lake, df: DataFrame, table: KeyedTable, aligned: bool = False
) -> StreamJob:
    def write_batch(batch_df: DataFrame, _: int) -> None:
        # Stateful streams run without AQE, so the first batch is not rebalanced by table
        # partition: the tasks that hold the state write it directly.
        if aligned:
            table.align_with(batch_df)
        table.upsert(batch_df)

    return StreamJob(name, lake, df, write_batch, table)

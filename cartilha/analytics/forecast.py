"""Literacy rate projections and forecasts for each municipality."""

from statistics import NormalDist

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cartilha.functions.measures import clip_percentage, is_percentage
from cartilha.model import CODE, KEY, RATE, TARGET, YEAR
from cartilha.operators.ordering import compute_quantiles
from cartilha.operators.years import latest_year, compute_yearly_rates
from cartilha.runtime import checkpoint, stage

HORIZON = 3
COVERAGE = 0.8

# A projection within this tolerance of its target counts as meeting it.
TOLERANCE = 1e-6

_ORIGIN_YEAR = "origin_year"
_EPSILON = 1e-9


def project_to_targets(silver: DataFrame, targets: DataFrame) -> DataFrame:
    """Extrapolate each municipality's linear trend to target years after Silver's latest year."""
    moments = (
        compute_yearly_rates(silver)
        .groupBy(CODE)
        .agg(*_regression_moments())
        .filter("n > 1")
    )
    future_targets = targets.dropna(subset=[TARGET]).filter(
        F.col(YEAR) > latest_year(silver)
    )
    slope = F.expr("sxy / sxx")
    projected = _predict_rate(slope)
    return future_targets.join(moments, CODE).select(
        *KEY,
        slope.alias("slope"),
        projected.alias("projected_rate"),
        TARGET,
        (projected >= F.col(TARGET) - TOLERANCE).alias("on_track"),
    )


def forecast(
    silver: DataFrame, horizon: int = HORIZON, coverage: float = COVERAGE
) -> DataFrame:
    """Forecast rates from the latest year, and from `horizon` years earlier as a backtest.

    Each municipality gets a linear trend through its own mean. Its slope is shrunk toward the
    pooled slope, more strongly for shorter histories and noisier rates. Prediction intervals are
    calibrated on the same method's errors one horizon earlier, so no data after a forecast
    origin leaks into that origin's rows.
    """
    max_year = silver.agg(F.max(YEAR)).first()[0] or 0
    origins = [max_year - steps * horizon for steps in range(3)]
    rates = checkpoint(compute_yearly_rates(silver).filter(is_percentage(RATE)))
    moments = checkpoint(
        rates.withColumn(_ORIGIN_YEAR, F.explode(F.lit(origins)))
        .filter(F.col(YEAR) <= F.col(_ORIGIN_YEAR))
        .groupBy(_ORIGIN_YEAR, CODE)
        .agg(*_regression_moments())
    )
    pooled = {
        row[_ORIGIN_YEAR]: row for row in _compute_pooled_stats(moments).collect()
    }

    shrinkage = _lookup_by_origin(
        {origin: _shrinkage_weight(row) for origin, row in pooled.items()}
    )
    pooled_slope = _lookup_by_origin(
        {origin: row.slope for origin, row in pooled.items()}
    )
    slope = (F.col("sxy") + shrinkage * pooled_slope) / (F.col("sxx") + shrinkage)
    year_offset = F.col(YEAR) - F.col("mean_year")
    error_scale = F.sqrt(
        1 + 1 / F.col("n") + year_offset * year_offset / (F.col("sxx") + shrinkage)
    )
    forecasts = stage(
        moments.withColumn(
            YEAR,
            F.explode(
                F.sequence(F.col(_ORIGIN_YEAR) + 1, F.col(_ORIGIN_YEAR) + horizon)
            ),
        )
        .select(
            _ORIGIN_YEAR,
            *KEY,
            _predict_rate(slope).alias("forecast_rate"),
            error_scale.alias("unit"),
        )
        .join(rates.withColumnRenamed(RATE, "actual_rate"), list(KEY), "left")
    )

    # Assume normally distributed residuals when there are no earlier errors to calibrate on.
    z_score = NormalDist().inv_cdf((1 + coverage) / 2)
    widths = {origin: z_score * row.noise**0.5 for origin, row in pooled.items()}
    errors = forecasts.filter(F.col(_ORIGIN_YEAR) < max_year).selectExpr(
        _ORIGIN_YEAR, "abs(actual_rate - forecast_rate) / unit AS error"
    )
    for row in compute_quantiles(
        errors, [_ORIGIN_YEAR], "error", {"width": coverage}
    ).collect():
        widths[row[_ORIGIN_YEAR] + horizon] = row.width

    point_forecast = F.col("forecast_rate")
    margin = F.col("unit") * _lookup_by_origin(widths)
    return forecasts.filter(F.col(_ORIGIN_YEAR) >= origins[1]).select(
        CODE,
        _ORIGIN_YEAR,
        YEAR,
        "actual_rate",
        "forecast_rate",
        clip_percentage(point_forecast - margin).alias("lower_rate"),
        clip_percentage(point_forecast + margin).alias("upper_rate"),
    )


def _regression_moments() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.avg(YEAR).alias("mean_year"),
        F.avg(RATE).alias("mean_rate"),
        F.regr_sxx(RATE, YEAR).alias("sxx"),
        F.regr_sxy(RATE, YEAR).alias("sxy"),
        F.regr_syy(RATE, YEAR).alias("syy"),
    ]


def _predict_rate(slope: Column) -> Column:
    return clip_percentage(
        F.col("mean_rate") + slope * (F.col(YEAR) - F.col("mean_year"))
    )


def _compute_pooled_stats(moments: DataFrame) -> DataFrame:
    """Compute the pooled slope, residual variance and variance of municipal slopes per origin."""
    explained_ss = F.sum(F.expr("try_divide(sxy * sxy, sxx)"))
    slope = F.try_divide(F.sum("sxy"), F.sum("sxx"))
    residual_var = F.try_divide(
        F.abs(F.sum("syy") - explained_ss), F.sum(F.expr("greatest(n - 2, 0)"))
    )
    return (
        moments.groupBy(_ORIGIN_YEAR)
        .agg(
            slope.alias("slope"),
            F.coalesce(residual_var, F.var_pop("mean_rate")).alias("noise"),
            F.try_divide(
                explained_ss
                - slope * F.sum("sxy")
                - F.count_if(F.col("n") > 1) * residual_var,
                F.sum("sxx"),
            ).alias("slope_variance"),
        )
        .fillna(0.0)
    )


def _shrinkage_weight(pooled: Row) -> float:
    """Return the pooled slope's weight; a municipality's own slope is weighted by its `sxx`."""
    return max(pooled.noise, _EPSILON) / max(pooled.slope_variance, _EPSILON)


def _lookup_by_origin(values: dict[int, float]) -> Column:
    entries = [F.lit(item) for entry in values.items() for item in entry]
    return F.try_element_at(
        F.create_map(*entries).cast("map<int, double>"), _ORIGIN_YEAR
    )

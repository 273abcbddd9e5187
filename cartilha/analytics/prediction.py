"""Models trained on earlier years and evaluated on the latest year as a holdout set.

Each model has a function that builds its examples, one that trains and saves it, and one that
scores examples with a saved model. Features are fixed expressions with no fitted state, so the
saved model is all that a later run needs.
"""

import logging

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartilha.functions.measures import clip_percentage, is_percentage
from cartilha.lake import Lake
from cartilha.model import (
    CODE,
    DEVELOPMENT,
    FEATURES,
    INFRASTRUCTURE,
    KEY,
    POPULATION,
    RATE,
    SPENDING,
    TARGET,
    YEAR,
)
from cartilha.operators.ordering import average_rank, with_rank
from cartilha.operators.years import latest_year, year_window, compute_yearly_rates
from cartilha.runtime import checkpoint, new_sortable_id

log = logging.getLogger(__name__)

RATE_MODEL = "literacy_rate"
MISS_MODEL = "target_miss"

Model = GeneralizedLinearRegressionModel

# Minimal ridge regularization to keep the solution unique when features are collinear.
_L2_PENALTY = 1e-6


def predict_rates(
    silver: DataFrame, profiles: DataFrame, lake: Lake, train: bool = True
) -> DataFrame:
    """Predict the latest year's rates from profiles, and report the root mean squared error.

    If `train` is False, load the model that an earlier run saved in the lake.
    """
    examples = checkpoint(build_rate_examples(silver, profiles))
    model = (
        _train(examples, "gaussian", lake, RATE_MODEL)
        if train
        else _load(lake, RATE_MODEL)
    )
    scored = _score_holdout(examples, model).select(
        *KEY,
        F.col("label").alias("actual_rate"),
        clip_percentage(F.col("prediction")).alias("predicted_rate"),
    )
    rmse = F.sqrt(F.avg(F.expr("pow(predicted_rate - actual_rate, 2)")))
    _report_metrics(
        scored.agg(F.count("*").alias("examples"), rmse.alias("rmse")), lake, RATE_MODEL
    )
    return scored


def predict_misses(
    silver: DataFrame, profiles: DataFrame, lake: Lake, train: bool = True
) -> DataFrame:
    """Predict the probability of missing the latest year's target, and report the ROC AUC.

    If `train` is False, load the model that an earlier run saved in the lake.
    """
    examples = checkpoint(build_target_miss_examples(silver, profiles))
    model = (
        _train(examples, "binomial", lake, MISS_MODEL)
        if train
        else _load(lake, MISS_MODEL)
    )
    scored = checkpoint(
        _score_holdout(examples, model).select(
            *KEY,
            (F.col("label") == 1).alias("missed"),
            F.coalesce("prediction", F.lit(0.5)).alias("miss_probability"),
        )
    )
    _report_metrics(compute_roc_auc(scored), lake, MISS_MODEL)
    return scored


def build_rate_examples(silver: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build rate examples from the year and profile, adding log transforms of skewed features."""
    log_features = [F.log1p(F.abs(name)) for name in (SPENDING, POPULATION)]
    # Missing-value indicators let the model learn a fill value for each null feature.
    missing_flags = [F.col(name).isNull() for name in (*FEATURES, POPULATION)]
    df = compute_yearly_rates(silver).filter(is_percentage(RATE)).join(profiles, CODE)
    features = [F.col(YEAR), *map(F.col, FEATURES), *log_features, *missing_flags]
    return _build_examples(df, silver, F.col(RATE), features)


def build_target_miss_examples(silver: DataFrame, profiles: DataFrame) -> DataFrame:
    """Build target-miss examples from features known in advance: target, history and profile."""
    df = (
        silver.dropna(subset=[*KEY, RATE, TARGET])
        .groupBy(*KEY)
        .agg(F.avg(RATE).alias(RATE), F.avg(TARGET).alias(TARGET))
        .withColumn("missed", F.col(RATE) < F.col(TARGET))
        .withColumns({name: clip_percentage(F.col(name)) for name in (RATE, TARGET)})
        .join(profiles.select(CODE, DEVELOPMENT, INFRASTRUCTURE), CODE, "left")
    )
    prior_years = year_window().rowsBetween(Window.unboundedPreceding, -1)
    target = F.col(TARGET)
    gap = F.col(RATE) - F.col(TARGET)
    prior_count = F.count("*").over(prior_years)
    year_offset = F.col(YEAR) - F.avg(YEAR).over(prior_years)
    # Slopes fitted on few years are mostly noise, so a ridge penalty shrinks them toward zero.
    slope = F.regr_sxy(RATE, YEAR).over(prior_years) / (
        F.regr_sxx(RATE, YEAR).over(prior_years) + 30
    )
    cold_start = [F.lit(1), target, F.col(DEVELOPMENT), F.col(DEVELOPMENT).isNull()]
    features = [
        target - F.last(RATE).over(prior_years),
        target - F.avg(RATE).over(prior_years),
        F.last(gap).over(prior_years),
        F.avg(gap).over(prior_years),
        year_offset,
        slope * year_offset,
        *[
            F.when(prior_count == 0, feature)
            for feature in (*cold_start, F.col(INFRASTRUCTURE))
        ],
    ]
    return _build_examples(df, silver, F.col("missed"), features)


def compute_roc_auc(scored: DataFrame) -> DataFrame:
    """Compute the exact ROC AUC from the Mann-Whitney U statistic of the misses; ties count half."""
    ranked = with_rank(scored, [YEAR], "miss_probability", average_rank().alias("rank"))
    missed = F.col("missed")
    positives = F.count_if(missed).cast("double")
    negatives = F.count_if(~missed)
    u_statistic = F.sum(F.when(missed, F.col("rank"))) - positives * (positives + 1) / 2
    auc = F.try_divide(u_statistic, positives * negatives)
    return ranked.agg(F.count("*").alias("examples"), auc.alias("auc"))


def _build_examples(
    df: DataFrame, silver: DataFrame, label: Column, features: list[Column]
) -> DataFrame:
    values = F.array(
        *[F.coalesce(feature.cast("double"), F.lit(0.0)) for feature in features]
    )
    examples = df.select(
        *KEY, label.cast("double").alias("label"), values.alias("features")
    )
    return examples.withColumn("held_out", F.col(YEAR) == latest_year(silver))


def _vectorize_features(examples: DataFrame) -> DataFrame:
    return examples.withColumn("features", array_to_vector(F.col("features")))


def _train(
    examples: DataFrame, family: str, lake: Lake, model_name: str
) -> Model | None:
    train_df = examples.filter("NOT held_out")
    if train_df.isEmpty():
        log.warning("There are no earlier years to train the %s model on", model_name)
        return None
    estimator = GeneralizedLinearRegression(
        family=family, regParam=_L2_PENALTY, tol=1e-3
    )
    model = estimator.fit(_vectorize_features(train_df))
    version_dir = lake.root / "models" / model_name / new_sortable_id()
    model.save(version_dir.uri)
    (version_dir / "_COMPLETE").touch()
    return model


def _load(lake: Lake, model_name: str) -> Model:
    """Load the latest model version that has a `_COMPLETE` marker."""
    markers = (lake.root / "models" / model_name).glob("*/_COMPLETE")
    if not markers:
        raise FileNotFoundError(
            f"No {model_name} model has been trained in {lake.root}"
        )
    return Model.load(max(marker.parent.uri for marker in markers))


def _score_holdout(examples: DataFrame, model: Model | None) -> DataFrame:
    holdout_df = examples.filter("held_out")
    if model is None:
        return holdout_df.withColumn("prediction", F.lit(None).cast("double"))
    return model.transform(_vectorize_features(holdout_df))


def _report_metrics(metrics: DataFrame, lake: Lake, model_name: str) -> None:
    stored = lake.report(f"{model_name}_accuracy").store(metrics)
    log.info(
        "Held-out accuracy of the %s model: %s", model_name, stored.first().asDict()
    )

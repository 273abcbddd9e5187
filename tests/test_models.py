"""Test models against reference solutions, or against simple baselines on held-out years."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cartilha.analytics import (
    associations,
    forecast,
    like_for_like,
    prediction,
    segments,
)
from cartilha.model import CODE, RATE, TARGET
from cartilha.queries import common_sql, models
from cartilha.queries.tables import load_history, load_profiles
from tests.compare import assert_same_rows, connect

FEATURES = ["idh", "infraestrutura_escolar", "investimento_aluno"]
SILVER_SCHEMA = f"{CODE} string, ano int, {RATE} double"
PROFILES_SCHEMA = f"{CODE} string, " + ", ".join(f"{name} double" for name in FEATURES)
RATES_WITH_PROFILES_SQL = (
    f"{common_sql.YEARLY_RATES} JOIN municipality_profiles USING (co_municipio)"
)


@pytest.fixture(scope="module", params=["awkward_dir", "medium_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def table(data_dir: str, statement: str) -> pd.DataFrame:
    return connect(data_dir).sql(statement).df()


def with_intercept(features: pd.DataFrame) -> np.ndarray:
    return np.column_stack([np.ones(len(features)), features.astype(float)])


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    differences = scores[labels].to_numpy()[:, None] - scores[~labels].to_numpy()
    return (np.sign(differences).mean() + 1) / 2


def invert_rates_after(silver_df, after: int):
    return silver_df.withColumn(
        RATE, F.expr(f"IF(ano > {after}, 100 - {RATE}, {RATE})")
    )


def assert_tight_clusters(points: pd.DataFrame, clusters_df) -> None:
    points = points.sort_values(["rate", CODE]).set_index(CODE)
    z_scores = ((points - points.mean()) / points.std(ddof=0)).fillna(0)

    def compute_inertia(labels) -> float:
        return (
            ((z_scores - z_scores.groupby(labels).transform("mean")) ** 2).sum().sum()
        )

    cluster_ids = clusters_df.toPandas().set_index(CODE).cluster_id
    assert sorted(cluster_ids.index) == sorted(points.index)
    centroids = z_scores.groupby(cluster_ids).mean()
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.rate.is_monotonic_increasing
    )
    nearest = np.linalg.norm(
        z_scores.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    ).argmin(axis=1)
    assert (nearest + 1 == cluster_ids[z_scores.index]).mean() >= 0.98
    assert compute_inertia(cluster_ids) <= compute_inertia(
        np.arange(len(z_scores)) * 5 // len(z_scores)
    )


def test_yearly_regressions_match_least_squares(spark, data_dir):
    samples = table(
        data_dir, f"FROM {RATES_WITH_PROFILES_SQL} WHERE rate BETWEEN 0 AND 100"
    )
    expected = []
    for year, rows in samples.dropna(subset=FEATURES).groupby("ano"):
        coefficients, (rss,), *_ = np.linalg.lstsq(
            with_intercept(rows[FEATURES]), rows.rate
        )
        r_squared = 1 - rss / rows.rate.var(ddof=0) / len(rows)
        expected.append((year, len(rows), *coefficients.tolist(), float(r_squared)))
    assert_same_rows(models.rate_drivers(spark, data_dir), expected)


def test_regressions_handle_rank_deficiency_and_constant_rates(spark):
    feature_vectors = [(0, 0, 0), (1, 0, 1), (0, 1, 1), (1, 1, 2), (2, 1, 3), (5, 5, 5)]
    profiles = [
        (str(n), *[0.1 * value for value in vector])
        for n, vector in enumerate(feature_vectors)
    ]
    underdetermined = [(str(n), 2020, float(n)) for n in (1, 2, 5)]
    collinear = [(str(n), 2021, float(n)) for n in range(5)]
    constant_rates = [(str(n), 2022, 0.1) for n in range(6)]
    regressions_df = associations.fit_yearly_regressions(
        spark.createDataFrame(
            underdetermined + collinear + constant_rates, SILVER_SCHEMA
        ),
        spark.createDataFrame(profiles, PROFILES_SCHEMA),
    )
    assert_same_rows(
        regressions_df,
        [
            (2020, 3, *[None] * 5),
            (2021, 5, *[None] * 5),
            (2022, 6, 0.1, 0.0, 0.0, 0.0, None),
        ],
    )


def test_like_for_like_trend_matches_fixed_effects_regression(spark, awkward_dir):
    rates = table(awkward_dir, f"FROM {common_sql.YEARLY_RATES}")
    dummies = pd.get_dummies(rates[["ano", CODE]].astype(str)).astype(float)
    yearly_stats = rates.groupby("ano").rate.agg(["count", "mean"])
    year_effects = np.linalg.lstsq(dummies, rates.rate)[0][: len(yearly_stats)]
    yearly_stats["adjusted"] = (
        yearly_stats["mean"].iloc[-1] + year_effects - year_effects[-1]
    )
    assert_same_rows(
        models.like_for_like_trend(spark, awkward_dir), yearly_stats.itertuples()
    )


def test_like_for_like_trend_is_null_for_years_disconnected_from_latest(spark):
    connected_rows = [
        ("a", 2020, 1.0),
        ("a", 2021, 3.0),
        ("b", 2021, 7.0),
        ("b", 2022, 8.0),
    ]
    rows = [("z", 2019, 9.0), *connected_rows]
    trend_df = like_for_like.compute_adjusted_trend(
        spark.createDataFrame(rows, SILVER_SCHEMA)
    )
    expected = [(2019, None), (2020, 5.0), (2021, 7.0), (2022, 8.0)]
    assert_same_rows(trend_df.select("ano", "adjusted_mean"), expected)


@pytest.mark.parametrize("span", [2, 1_500])
def test_like_for_like_trend_scales_to_many_years(spark, span):
    rows = [
        (str(start_year), year, start_year % 11 + year % 7 / 2)
        for start_year in range(1_500 - span + 1)
        for year in range(start_year, start_year + span)
    ]
    trend_df = like_for_like.compute_adjusted_trend(
        spark.createDataFrame(rows, SILVER_SCHEMA)
    )
    expected = [(year, (1_500 - span) % 11 + year % 7 / 2) for year in range(1_500)]
    assert_same_rows(trend_df.select("ano", "adjusted_mean"), expected)


def test_rate_predictions_match_or_beat_least_squares_baseline(spark, medium_dir, lake):
    samples = table(
        medium_dir, f"FROM {RATES_WITH_PROFILES_SQL} WHERE rate BETWEEN 0 AND 100"
    )
    held_out = samples.ano == samples.ano.max()
    inputs = samples[["ano", *FEATURES]]
    design_matrix = with_intercept(inputs.fillna(inputs[~held_out].mean()))
    baseline = (
        design_matrix[held_out]
        @ np.linalg.lstsq(design_matrix[~held_out], samples.rate[~held_out])[0]
    )

    inputs = load_history(spark, medium_dir), load_profiles(spark, medium_dir)
    predictions = prediction.predict_rates(*inputs, lake).toPandas()

    assert sorted(predictions[CODE]) == sorted(samples[CODE][held_out])
    assert predictions.predicted_rate.between(0, 100).all()
    error = np.linalg.norm(predictions.predicted_rate - predictions.actual_rate)
    assert error <= np.linalg.norm(baseline - samples.rate[held_out])
    metrics = lake.report("literacy_rate_accuracy").read().first()
    assert metrics.rmse == pytest.approx(error / np.sqrt(len(predictions)))


def test_miss_predictions_match_or_beat_previous_rate_baseline(spark, medium_dir, lake):
    baseline = table(
        medium_dir,
        f"""SELECT {CODE}, avg({RATE}) < avg({TARGET}) AS missed, coalesce(avg({TARGET})
                   - lag(avg({RATE})) OVER (PARTITION BY {CODE} ORDER BY ano), 0) AS score
            FROM literacy_history WHERE {CODE} IS NOT NULL AND ano + {RATE} + {TARGET} IS NOT NULL
            GROUP BY {CODE}, ano QUALIFY ano = {common_sql.LATEST_YEAR}""",
    )

    inputs = load_history(spark, medium_dir), load_profiles(spark, medium_dir)
    predictions = prediction.predict_misses(*inputs, lake).toPandas()

    assert (
        predictions.set_index(CODE).missed.to_dict()
        == baseline.set_index(CODE).missed.to_dict()
    )
    assert predictions.miss_probability.between(0, 1).all()
    auc = area_under_curve(predictions.miss_probability, predictions.missed)
    assert auc >= area_under_curve(baseline.score, baseline.missed)
    assert lake.report("target_miss_accuracy").read().first().auc == pytest.approx(auc)


@pytest.mark.parametrize(
    "predict", [prediction.predict_rates, prediction.predict_misses]
)
def test_saved_models_reproduce_scores_without_holdout_leakage(
    spark, awkward_dir, lake, predict
):
    silver_df = load_history(spark, awkward_dir)
    profiles_df = load_profiles(spark, awkward_dir)

    def collect_scores(df, train: bool = True) -> list[tuple]:
        return [
            (row[0], row[-1]) for row in predict(df, profiles_df, lake, train).collect()
        ]

    original_scores = collect_scores(silver_df)
    assert original_scores and all(score is not None for _, score in original_scores)
    assert_same_rows(collect_scores(silver_df, train=False), original_scores)
    assert_same_rows(
        collect_scores(invert_rates_after(silver_df, after=2021)), original_scores
    )


def test_predictions_without_training_years(spark, awkward_dir, lake):
    inputs = load_history(spark, awkward_dir).where("ano = 2022"), load_profiles(
        spark, awkward_dir
    )
    assert {row[-1] for row in prediction.predict_rates(*inputs, lake).collect()} == {
        None
    }
    assert {row[-1] for row in prediction.predict_misses(*inputs, lake).collect()} == {
        0.5
    }


@pytest.mark.parametrize(
    "earlier_rates",
    [[40.0], [40.0] * 6, [0.0, 0.0], [10.0, 20.0, 30.0, 70.0, 80.0, 90.0]],
)
def test_predictions_from_degenerate_training_years(spark, lake, earlier_rates):
    rows = [
        (str(n), year, rate)
        for n, rate in enumerate(earlier_rates)
        for year in (2021, 2022)
    ]
    silver_df = spark.createDataFrame([*rows, ("9", 2022, 60.0)], SILVER_SCHEMA)
    profiles_df = spark.createDataFrame(
        [(str(n), n / 10, 1.0, None) for n in range(10)], PROFILES_SCHEMA
    )
    inputs = silver_df.withColumn(TARGET, F.lit(50.0)), profiles_df.withColumn(
        "populacao", F.lit(7)
    )
    for predict, max_score in (
        (prediction.predict_rates, 100),
        (prediction.predict_misses, 1),
    ):
        scores = [row[-1] for row in predict(*inputs, lake).collect()]
        assert len(scores) == len(earlier_rates) + 1
        assert all(0 <= score <= max_score for score in scores)


def test_forecasts_beat_naive_baseline_with_80_percent_interval_coverage(
    spark, medium_dir
):
    rates = table(
        medium_dir, f"FROM {common_sql.YEARLY_RATES} WHERE rate BETWEEN 0 AND 100"
    )
    origin_year = rates.ano.max() - 3
    last_rates = (
        rates[rates.ano <= origin_year].sort_values("ano").groupby(CODE).rate.last()
    )

    forecasts = models.forecast_rates(spark, medium_dir).toPandas()

    assert len(forecasts) == 3 * (len(last_rates) + rates[CODE].nunique())
    backtest = forecasts.dropna(subset="actual_rate")
    assert (
        0.7
        <= backtest.actual_rate.between(backtest.lower_rate, backtest.upper_rate).mean()
        <= 0.9
    )
    mae = (backtest.forecast_rate - backtest.actual_rate).abs().mean()
    assert mae < (backtest[CODE].map(last_rates) - backtest.actual_rate).abs().mean()


@pytest.mark.parametrize("first_year", [2015, 2019])
def test_forecasts_have_ordered_bounds_and_no_future_leakage(
    spark, awkward_dir, first_year
):
    silver_df = load_history(spark, awkward_dir).where(f"ano >= {first_year}")
    rows, perturbed_rows = (
        forecast.forecast(df).drop("actual_rate").collect()
        for df in (silver_df, invert_rates_after(silver_df, after=2019))
    )
    assert {row.origin_year for row in rows} == {2019, 2022}
    assert all(
        0 <= row.lower_rate <= row.forecast_rate <= row.upper_rate <= 100
        for row in rows
    )
    assert_same_rows(
        *(
            [row for row in result if row.origin_year == 2019]
            for result in (rows, perturbed_rows)
        )
    )


def test_clusters_are_tight_and_ordered_by_literacy(spark, data_dir):
    points = table(
        data_dir,
        f"""SELECT {CODE}, avg({RATE}) AS rate, {", ".join(FEATURES)}
            FROM literacy_history JOIN municipality_profiles USING ({CODE})
            WHERE {RATE} BETWEEN 0 AND 100 GROUP BY ALL ORDER BY rate, {CODE}""",
    )
    assert_tight_clusters(
        points.dropna(), models.cluster_vulnerability(spark, data_dir)
    )


@pytest.mark.parametrize(
    "place",
    [
        lambda n: (n / 10, n, n, n),
        lambda n: (50, 1, 1, n % 5 * (n % 40 < 5)),
        lambda n: (n % 97, n % 13, n % 7, 1e9 * n if n < 3 else n % 5),
    ],
    ids=["even_line", "heavy_ties", "far_outliers"],
)
def test_clustering_handles_edge_case_distributions(spark, lake, place):
    rows = [(f"{n:04}", *map(float, place(n))) for n in range(1_000)]
    silver_df = spark.createDataFrame(
        [(code, 2023, rate) for code, rate, *_ in rows], SILVER_SCHEMA
    )
    profiles_df = spark.createDataFrame(
        [(code, *features) for code, _, *features in rows], PROFILES_SCHEMA
    )
    points = pd.DataFrame(rows, columns=[CODE, "rate", *FEATURES])
    assert_tight_clusters(
        points, segments.vulnerability_clusters(silver_df, profiles_df, lake)
    )


@pytest.mark.parametrize("places", [1, 5])
def test_clustering_handles_few_distinct_points(spark, lake, places):
    rates = [(str(n), 2023, float(min(n, places - 1)) ** 3) for n in range(60)]
    profiles_df = spark.createDataFrame(
        [(code, 0.1, 0.1, 0.1) for code, *_ in rates], PROFILES_SCHEMA
    )
    clusters_df = segments.vulnerability_clusters(
        spark.createDataFrame(rates, SILVER_SCHEMA), profiles_df, lake
    )
    assert_same_rows(
        clusters_df.drop(CODE).distinct(), [(float(n**3), n + 1) for n in range(places)]
    )
    report_rows = (
        lake.report("vulnerability_clusters").read().orderBy("cluster_id").collect()
    )
    assert [row.municipalities for row in report_rows] == [1] * (places - 1) + [
        61 - places
    ]


def test_peers_are_nearest_neighbours_within_state(spark, data_dir):
    rows = table(
        data_dir, f"FROM {RATES_WITH_PROFILES_SQL} WHERE ano = {common_sql.LATEST_YEAR}"
    )
    rows = rows.dropna(subset=["uf", *FEATURES]).set_index(CODE).sort_index()
    scaled_features = rows[FEATURES] / rows[FEATURES].std(ddof=0)
    expected = []
    for code, row in rows.iterrows():
        candidates = scaled_features[rows.uf == row.uf].drop(code)
        distances = ((candidates - scaled_features.loc[code]) ** 2).sum(axis=1) ** 0.5
        for rank, (peer, distance) in enumerate(distances.nsmallest(5).items(), 1):
            expected.append(
                (code, rank, peer, distance, float(row.rate - rows.rate[peer]))
            )
    assert_same_rows(models.peer_benchmarks(spark, data_dir), expected)

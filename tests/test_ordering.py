import random

import numpy as np
import pytest

from cartilha.operators import ordering
from tests.compare import assert_same_rows


@pytest.fixture(scope="module")
def groups() -> dict[str | None, list[float]]:
    rng = random.Random(5)
    return {
        "spread": [rng.uniform(-200, 200) for _ in range(300)],
        "one slice": [50 + rng.randrange(40) * 1e-9 for _ in range(101)],
        "extremes": [-1e300, -1.0, -5e-324, -0.0, 0.0, 5e-324, 1e300],
        "single": [7.0],
        None: [1.0, 2.0],
    }


@pytest.fixture(scope="module")
def rows(spark, groups):
    records = [
        (name, value)
        for name, group_values in groups.items()
        for value in [*group_values, None]
    ]
    return spark.createDataFrame(records, "name string, value double")


def test_ranks_match_brute_force(rows, groups):
    ranked_df = ordering.with_rank(
        rows, ["name"], "value", ordering.descending_rank().alias("rank")
    )
    expected = [(name, None, None) for name in groups] + [
        (name, value, 1 + sum(other > value for other in values))
        for name, values in groups.items()
        for value in values
    ]
    assert_same_rows(ranked_df, expected)


def test_quantiles_interpolate_linearly(rows, groups):
    probabilities = {"least": 0, "third": 1 / 3, "half": 0.5, "greatest": 1}
    expected = [
        (name, len(values), *np.quantile(values, list(probabilities.values())).tolist())
        for name, values in groups.items()
    ]
    assert_same_rows(
        ordering.compute_quantiles(rows, ["name"], "value", probabilities), expected
    )


def test_weighted_median_treats_weights_as_frequencies(spark):
    df = spark.sql(
        "SELECT 1 AS g, * FROM VALUES (1D, 3), (2D, 1), (9D, 2) AS t(value, weight)"
    )
    assert ordering.compute_medians(df, ["g"], "value", "weight").collect() == [
        (1, 6, 1.5)
    ]


def test_narrow_value_range_is_split_into_balanced_slices(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    df = spark.range(100_000).selectExpr("1 AS g", "99.99D + id / 1e7 AS value")
    slice_sizes = (
        ordering.count_values_by_slice(df, ["g"], "value")
        .groupBy("slice")
        .count()
        .collect()
    )
    assert max(size for _, size in slice_sizes) < 25_000

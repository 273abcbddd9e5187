import math
import random

from cartilha.operators.neighbours import find_nearest_neighbours
from tests.brute_force import group_by
from tests.compare import assert_same_rows


def test_nearest_neighbours_match_brute_force_across_cells(spark):
    rng = random.Random(11)
    coords_by_group = {
        "cloud": [[rng.gauss(0, 1) for _ in range(3)] for _ in range(400)]
        + [[1e6, 0, 0]],
        "grid of ties": [[rng.randrange(4) for _ in range(3)] for _ in range(150)],
        "mostly copies": [[1, 1, 1]] * 80
        + [[1, 1, z] for z in range(30)]
        + [[500, 1, 1]],
        "pair": [[0, 0, 0], [3, 4, 0]],
        "alone": [[0, 0, 0]],
    }
    points = [
        (f"{group} {rng.random()}", group, *map(float, coords))
        for group, members in coords_by_group.items()
        for coords in members
    ]
    expected = []
    for members in group_by(points, lambda point: point[1]).values():
        for point_id, _, *coords in members:
            neighbours = sorted(
                (
                    math.sqrt(
                        sum(
                            (a - b) ** 2
                            for a, b in zip(coords, other_coords, strict=True)
                        )
                    ),
                    other_id,
                )
                for other_id, _, *other_coords in members
                if other_id != point_id
            )
            expected += [
                (point_id, rank, *neighbour)
                for rank, neighbour in enumerate(neighbours[:5], 1)
            ]

    points_df = spark.createDataFrame(
        points, "id string, uf string, x double, y double, z double"
    )
    neighbours_df = find_nearest_neighbours(
        points_df, "id", "uf", ["x", "y", "z"], count=5, cell_sites=12
    )
    assert_same_rows(
        neighbours_df.select("id", "place", "distance", "neighbour"), expected
    )

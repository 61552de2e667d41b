"""Compare the filtered joins with brute-force pairwise results."""

import random
from itertools import combinations

import pytest
from pyspark.sql.functions import spark_partition_id

from ridelake.functions.geo import METRES_PER_DEGREE
from ridelake.operators import proximity
from tests import brute_force
from tests.support import assert_rows_equal, collect_rows

POINT_SCHEMA = "id string, position struct<lat: double, lon: double>"


def generate_points(count, seed):
    """Generate points near a town, the antimeridian and a pole, with a dense cluster and duplicate coordinates."""
    rng = random.Random(seed)

    def jitter(centre, max_offset):
        return centre + rng.uniform(-max_offset, max_offset)

    positions = [(jitter(45, 0.02), jitter(5, 0.03)) for _ in range(count)]
    positions += [(jitter(45, 0.001), jitter(5, 0.001)) for _ in range(count)]
    positions += [(jitter(0, 0.004), (jitter(0, 0.004) % 360) - 180) for _ in range(12)]
    positions += [(jitter(89.996, 0.004), jitter(0, 180)) for _ in range(12)]
    positions += [(45.01, 5.01)] * 5
    return [(f"P{i:03}", position) for i, position in enumerate(positions)]


def find_nearby_pairs(points):
    distances = (
        (a, b, brute_force.haversine_metres(p, q))
        for (a, p), (b, q) in combinations(points, 2)
    )
    return [pair for pair in distances if pair[2] <= 300]


@pytest.mark.parametrize("max_cell_sites", [4, 1000])
def test_distance_join_matches_brute_force_across_the_globe(spark, max_cell_sites):
    points = generate_points(60, seed=1)
    points_df = spark.createDataFrame(points, POINT_SCHEMA)
    pairs_df = proximity.join_within_distance(
        points_df, points_df.toDF("other", "other_position"), 300, max_cell_sites
    )
    assert_rows_equal(
        pairs_df.filter("id < other").select("id", "other", "metres"),
        find_nearby_pairs(points),
    )


def test_distance_join_splits_skewed_cell_across_tasks(spark):
    dense_df = spark.range(1500).selectExpr(
        "id", "struct(45D AS lat, 5D AS lon) AS position"
    )
    pairs_df = proximity.join_within_distance(
        dense_df, dense_df.toDF("other", "other_position"), 300, max_cell_sites=32
    )
    partition_sizes = [
        count
        for _, count in collect_rows(pairs_df.groupBy(spark_partition_id()).count())
    ]
    assert (
        sum(partition_sizes) == 1500**2
        and max(partition_sizes) < sum(partition_sizes) / 3
    )


@pytest.mark.parametrize(("metres_apart", "groups"), [(299.9, 1), (300.1, 2)])
def test_proximity_grouping_avoids_pairwise_comparison_of_dense_stops(
    spark, metres_apart, groups
):
    # Comparing all 2.5 billion pairs would take minutes. The stops form two lines, and only
    # their nearest endpoints are `metres_apart` from each other.
    offset = f"(1 - 2 * (id % 2)) * ({metres_apart} / 2 + (49999 - id div 2) / 1000) / {METRES_PER_DEGREE}D"
    stops_df = spark.range(100_000).selectExpr(
        "id", f"struct(45 + {offset} AS lat, 5D AS lon) AS position"
    )
    assert (
        proximity.group_by_proximity(stops_df, 300)
        .select("group_id")
        .distinct()
        .count()
        == groups
    )


@pytest.mark.parametrize("max_cell_pairs", [1, 4096])
def test_proximity_groups_match_connected_components(spark, max_cell_pairs):
    points = generate_points(350, seed=2)
    expected = brute_force.connected_components(
        dict(points), [pair[:2] for pair in find_nearby_pairs(points)]
    )
    result_df = proximity.group_by_proximity(
        spark.createDataFrame(points, POINT_SCHEMA), 300, max_cell_pairs
    )
    assert_rows_equal(result_df, expected.items())


@pytest.mark.parametrize("max_cell_sites", [12, 1000])
def test_nearest_target_and_count_are_independent_of_cell_refinement(
    spark, max_cell_sites
):
    points = [*generate_points(80, seed=3), ("lonely", (10.0, 10.0))]
    targets = generate_points(80, seed=4)
    expected = []
    for point_id, position in points:
        candidates = sorted(
            (brute_force.haversine_metres(position, other), target_id)
            for target_id, other in targets
        )
        within_radius = [candidate for candidate in candidates if candidate[0] <= 1000]
        expected.append(
            (
                point_id,
                len(within_radius),
                *(within_radius[0] if within_radius else (None, None)),
            )
        )
    result_df = proximity.find_nearest_within(
        spark.createDataFrame(points, POINT_SCHEMA),
        spark.createDataFrame(targets, POINT_SCHEMA),
        1000,
        max_cell_sites,
    )
    assert_rows_equal(
        result_df.select("id", "in_reach", "metres", "nearest_id"), expected
    )

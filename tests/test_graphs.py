"""Test graph algorithms and the network jobs that use them against brute-force implementations."""

import random
from collections import Counter, defaultdict
from itertools import pairwise, product

import pytest

from ridelake.operators import centrality, graphs
from ridelake.plans import network
from tests import brute_force
from tests.support import (
    assert_rows_equal,
    collect_rows,
    run_sql,
    run_named_query,
    write_tables,
)


def test_connected_components_of_long_chain_star_and_isolated_pairs(spark):
    chain = random.Random(3).sample(range(400), 400)
    edges = [
        *pairwise(chain),
        *((500, leaf) for leaf in range(450, 500)),
        (900, 901),
        (901, 900),
    ]
    edges_df = spark.createDataFrame(
        [*edges, (950, 950), (None, 3)], "src int, dst int"
    )
    expected = brute_force.connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_rows_equal(graphs.connected_components(edges_df), expected.items())


def test_shortest_paths_without_broadcast_prefer_fewer_hops(spark, tight_limits):
    rng = random.Random(4)
    edges = [
        (rng.randrange(30), rng.randrange(30), rng.randint(0, 3)) for _ in range(80)
    ]
    edges += [
        (0, 100, 1),
        *((node, node + 1, 1) for node in range(100, 110)),
        (200, 0, 1),
    ]
    edges_df = spark.createDataFrame(edges, "src int, dst int, length int")
    paths_df = graphs.shortest_paths(
        edges_df, spark.createDataFrame([(0,)], "node int")
    )
    assert_rows_equal(
        paths_df,
        [(node, *cost) for node, cost in brute_force.shortest_paths(edges, 0).items()],
    )


def test_sampled_betweenness_approximates_exact_scores_and_preserves_zeros(spark):
    rng = random.Random(5)
    edges = {(node, rng.randrange(min(node, 12))) for node in range(1, 150)} | {
        (20, 21),
        (5, 40),
    }
    symmetric_edges = edges | {(dst, src) for src, dst in edges}
    edges_df = spark.createDataFrame(list(symmetric_edges), "src int, dst int")
    estimates = dict(collect_rows(centrality.betweenness(edges_df, first_sources=120)))
    exact = brute_force.betweenness(symmetric_edges)
    assert estimates == pytest.approx(exact, abs=0.02)
    assert {estimates[node] for node in exact if exact[node] == 0} == {0.0}


def test_betweenness_samples_more_sources_when_variance_is_high(spark):
    # Two stars joined by a bridge. In a tree, a node is on the paths between its branches.
    star_sizes = (500, 1500)
    bridge = [0, 1, 2, 3, 4, 5]
    leaf_edges = [
        (bridge[-side], 1000 * (side + 1) + leaf)
        for side in (0, 1)
        for leaf in range(star_sizes[side])
    ]
    edges_df = graphs.symmetrise_edges(
        spark.createDataFrame([*pairwise(bridge), *leaf_edges], "src int, dst int")
    )
    num_other_nodes = sum(star_sizes) + len(bridge) - 1
    exact = {leaf: 0.0 for _, leaf in leaf_edges}
    for node in bridge:
        left_size = star_sizes[0] + node
        right_size = num_other_nodes - star_sizes[0] - node
        same_branch_pairs = (left_size**2 if node > 0 else left_size) + (
            right_size**2 if node < 5 else right_size
        )
        exact[node] = (
            (num_other_nodes**2 - same_branch_pairs)
            / num_other_nodes
            / (num_other_nodes + 1)
        )
    assert dict(collect_rows(centrality.betweenness(edges_df))) == pytest.approx(
        exact, abs=0.035
    )


def get_cluster_edges(data_dir):
    _, rows = run_sql(
        """SELECT a.code, b.code, count(DISTINCT line_id)
        FROM line_clusters a JOIN line_clusters b USING (line_id)
        WHERE abs(a.way_order - b.way_order) = 1 AND a.code != b.code GROUP BY ALL""",
        data_dir,
    )
    return {(src, dst): weight for src, dst, weight in rows}


def find_hub_node(data_dir, table, column):
    ranking_query = f"""SELECT {column} FROM {table} WHERE {column} IS NOT NULL
        GROUP BY 1 ORDER BY count(DISTINCT line_id) DESC, 1"""
    return run_sql(ranking_query, data_dir)[1][0][0]


def get_stop_times_by_trip(data_dir):
    cluster_by_stop = {
        row["stop_code"]: row["cluster_code"]
        for row in run_named_query("stop_clusters", data_dir)
    }
    stop_times = defaultdict(list)
    for call in sorted(
        run_named_query("calls", data_dir), key=lambda call: call["stop_sequence"]
    ):
        stop_times[call["trip_id"]].append(
            (cluster_by_stop.get(call["stop_code"]), call["arrival"], call["departure"])
        )
    return stop_times


@pytest.mark.parametrize(
    ("job", "score"),
    [
        (network.cluster_importance_rank, brute_force.pagerank),
        (network.approx_cluster_betweenness, brute_force.betweenness),
    ],
)
def test_cluster_centrality_matches_brute_force(spark, rough_dir, job, score):
    edges = get_cluster_edges(rough_dir)
    degrees = Counter(src for src, _ in edges)
    expected = [(code, degrees[code], value) for code, value in score(edges).items()]
    assert_rows_equal(job(spark, rough_dir), expected)


def test_fewest_rides_counts_transfers_and_breaks_ties_by_last_line_id(spark, tmp_path):
    lines = {
        "L2": "HAB",
        "L1": "HAHC",
        "L3": "H",
        "L4": "BD",
        "L5": "CDE",
        "L6": "EF",
        "L7": "XY",
    }
    rows = [
        {"line_id": line, "way_order": order, "code": code}
        for line, codes in lines.items()
        for order, code in enumerate([*codes, None])
    ]
    assert_rows_equal(
        network.fewest_rides_from_hub(
            spark, write_tables(tmp_path, line_clusters=rows * 2)
        ),
        [
            ("H", 0, None),
            ("A", 1, "L1"),
            ("B", 1, "L2"),
            ("C", 1, "L1"),
            ("D", 2, "L4"),
            ("E", 2, "L5"),
            ("F", 3, "L6"),
            ("X", None, None),
            ("Y", None, None),
        ],
    )


@pytest.fixture(scope="module")
def chaotic_dir(tmp_path_factory):
    """Write a synthetic timetable with randomly missing and out-of-order times."""
    rng = random.Random(6)

    def generate_time():
        return rng.choice(
            [None, *[f"{rng.randint(6, 9)}:{rng.randrange(0, 60, 5):02}:00"] * 6]
        )

    return write_tables(
        tmp_path_factory.mktemp("chaotic"),
        line_stops=[
            {
                "code": f"{stop:04}",
                "cluster": f"C{stop // 2}",
                "line_id": "L",
                "way_order": stop,
            }
            for stop in range(56)
        ],
        trips=[(f"T{trip}", "R", f"S{trip % 4}") for trip in range(38)],
        calendar_dates=[
            (f"S{service}", 20220101 + day)
            for service, day in product(range(5), range(8))
            if rng.random() < 0.5
        ],
        stop_times=[
            (
                f"T{trip}",
                str(rng.randrange(60)),
                generate_time(),
                generate_time(),
                sequence,
            )
            for trip, sequence in product(range(40), range(0, 14, 2))
        ],
    )


@pytest.mark.parametrize("folder", ["rough_dir", "chaotic_dir"])
def test_fastest_rides_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    legs = {
        (src, dst, arrival - departure)
        for stop_times in get_stop_times_by_trip(data_dir).values()
        for (src, _, departure), (dst, arrival, _) in pairwise(stop_times)
        if None not in (src, dst, departure, arrival) and arrival > departure
    }
    path_costs = brute_force.shortest_paths(
        legs, find_hub_node(data_dir, "line_stops", "cluster")
    )
    expected = [(cluster, *cost) for cluster, cost in path_costs.items()]
    assert_rows_equal(network.fastest_ride_from_hub(spark, data_dir), expected)


@pytest.mark.parametrize("folder", ["rough_dir", "chaotic_dir"])
def test_earliest_arrivals_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    stop_times = get_stop_times_by_trip(data_dir)
    origin = find_hub_node(data_dir, "line_stops", "cluster")
    _, trip_services = run_sql("SELECT trip_id, service_id FROM trips", data_dir)
    rides_by_date = defaultdict(list)
    for (trip_id, service_id), calendar_row in product(
        trip_services, run_named_query("service_dates", data_dir)
    ):
        if service_id == calendar_row["service_id"]:
            rides_by_date[calendar_row["service_date"]] += [
                (src, departure, dst, arrival)
                for i, (src, _, departure) in enumerate(stop_times[trip_id])
                for dst, arrival, _ in stop_times[trip_id][i + 1 :]
                if None not in (src, dst, departure, arrival) and arrival >= departure
            ]

    expected = []
    for service_date, rides in rides_by_date.items():
        earliest_arrivals, previous_arrivals = {origin: 25200}, None
        while earliest_arrivals != previous_arrivals:
            previous_arrivals = dict(earliest_arrivals)
            for src, departure, dst, arrival in rides:
                if src in earliest_arrivals and earliest_arrivals[src] <= departure:
                    earliest_arrivals[dst] = min(
                        earliest_arrivals.get(dst, arrival), arrival
                    )
        expected += [
            (service_date, *cluster_arrival)
            for cluster_arrival in earliest_arrivals.items()
        ]
    assert_rows_equal(network.earliest_arrival_from_hub(spark, data_dir), expected)

"""Reachability from the main interchange: fewest rides, shortest ride time and earliest arrival."""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    date_from_unix_date,
    expr,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from ridelake.analytics.topology import get_line_memberships
from ridelake.functions.dates import HOUR_SECONDS
from ridelake.models import network, timetable
from ridelake.operators.graphs import shortest_paths
from ridelake.operators.packed import flatten, resident, unpack
from ridelake.operators.sequences import LagFold
from ridelake.operators.skew import share_out, prepare_for_skew_join
from ridelake.workspace import LoopState, Scratch, pin

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_UNREACHABLE_TIME = 2**31 - 1
_TRIPS_PER_BUNDLE = 200
_CALL_COLUMNS = ["stop_sequence", "cluster_code", "arrival", "departure"]


def compute_min_rides(line_clusters: DataFrame) -> DataFrame:
    """Compute the minimum ``rides`` to each cluster (null if unreachable) and a line for the last ride.

    Both lines and clusters are graph nodes, which avoids an edge for every cluster pair on a line.
    """
    memberships = get_line_memberships(line_clusters).selectExpr(
        "*",
        "'cluster ' || cluster_code AS stop_node",
        "'line ' || line_id AS line_node",
    )
    edges = memberships.selectExpr(
        "stack(2, stop_node, line_node, 1, line_node, stop_node, 0) AS (src, dst, length)"
    )
    origin = network.find_main_interchange(memberships, "stop_node").toDF("node")
    path_costs = shortest_paths(edges, origin).select("node", "cost")
    last_line = when(col("line_rides") == col("rides"), col("line_id"))
    return (
        memberships.join(path_costs.toDF("stop_node", "rides"), "stop_node", "left")
        .join(path_costs.toDF("line_node", "line_rides"), "line_node", "left")
        .groupBy("cluster_code", col("rides").cast("int").alias("rides"))
        .agg(F.min(last_line).alias("last_line_id"))
    )


def compute_min_ride_times(stop_times: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Compute the minimum in-vehicle time to each reachable cluster over any trip legs, ignoring waits."""
    clusters = network.get_clusters_by_stop_code(line_stops)
    calls = timetable.parse_stop_times(stop_times)
    legs = timetable.scan_trips(
        calls.select("trip_id", "stop_sequence", "stop_code", "arrival", "departure"),
        from_code=LagFold("stop_code"),
        left_at=LagFold("departure"),
    )
    edges = (
        legs.filter("arrival > left_at")
        .groupBy("from_code", "stop_code")
        .agg(expr("min(arrival - left_at) AS length"))
        .join(clusters.toDF("from_code", "src"), "from_code")
        .join(clusters.toDF("stop_code", "dst"), "stop_code")
        .groupBy("src", "dst")
        .agg(F.min("length").alias("length"))
    )
    origin = pin(network.find_main_interchange(line_stops, "cluster").toDF("node"))
    return shortest_paths(pin(edges), origin).toDF(
        "cluster_code", "ride_seconds", "legs"
    )


def compute_earliest_arrivals(
    stop_times: DataFrame,
    trips: DataFrame,
    service_dates: DataFrame,
    line_stops: DataFrame,
    departure_seconds: int = 7 * HOUR_SECONDS,
) -> DataFrame:
    """Compute the earliest ``arrival_seconds`` at each reachable cluster for all service dates at once.

    Dates with the same services are searched once. Each iteration adds one full ride, so the
    iteration count is the number of rides in the optimal journeys. Trips are bundled by route and
    not reshuffled: an iteration shuffles only the improved arrivals to the bundles that serve them,
    and the results back.
    """
    date_mapping = pin(
        timetable.group_dates_by_service_pattern(trips, service_dates, [])[1]
    )
    representative_dates = date_mapping.filter("service_date = typical_date")
    origin = network.find_main_interchange(line_stops, "cluster").first()
    initial_arrivals = representative_dates.select(
        lit(origin and origin.cluster_code).cast("string").alias("cluster_code"),
        unix_date("service_date").alias("day"),
        lit(departure_seconds).alias("arrival_seconds"),
        lit(True).alias("improved"),
    )
    state = LoopState(initial_arrivals.dropna())
    row_count = stop_times.count()
    with Scratch(stop_times.sparkSession) as scratch:
        service_days = timetable.collect_service_days(
            service_dates.join(representative_dates, "service_date", "semi")
        )
        bundles = scratch.pin(
            _build_trip_bundles(
                stop_times,
                trips.join(service_days, "service_id"),
                line_stops,
                row_count,
            )
        )
        bundle_clusters = scratch.pin(
            bundles.selectExpr(
                "bundle", "posexplode(clusters) AS (place, cluster_code)"
            )
        )
        with resident(share_out(bundles, row_count, "bundle")) as cached_bundles:
            while not (frontier := state.rows.filter("improved")).isEmpty():
                frontier_by_bundle = (
                    share_out(
                        frontier.join(bundle_clusters, "cluster_code"),
                        row_count,
                        "bundle",
                    )
                    .groupBy("bundle")
                    .agg(expr("collect_list((place, day, arrival_seconds)) AS waiting"))
                )
                active_bundles = cached_bundles.join(
                    frontier_by_bundle.hint("shuffle_hash"), "bundle"
                ).drop("bundle")
                candidates = unpack(
                    active_bundles,
                    _scan_trip_bundle,
                    "cluster_code string, day int, offered int",
                )
                state.advance(
                    state.rows.unionByName(candidates, allowMissingColumns=True)
                    .groupBy("cluster_code", "day")
                    .agg(
                        expr(
                            "least(min(offered), min(arrival_seconds)) AS arrival_seconds"
                        ),
                        expr(
                            f"min(offered) < ifnull(min(arrival_seconds), {_UNREACHABLE_TIME}) AS improved"
                        ),
                    )
                )
    arrivals = state.rows.withColumn("typical_date", date_from_unix_date("day"))
    return arrivals.join(date_mapping, "typical_date").select(
        "service_date", "cluster_code", "arrival_seconds"
    )


def _build_trip_bundles(
    stop_times: DataFrame, trips: DataFrame, line_stops: DataFrame, row_count: int
) -> DataFrame:
    """Bucket each route's trips into one row per ``bundle``, with its ``clusters`` and each trip's ``days``.

    The other columns list each trip's calls in order. ``places`` holds indices into ``clusters``.
    Missing times are filled with a negative sentinel that is too early to board or alight at.
    """
    bundle_counts = (
        trips.groupBy("route_id")
        .agg(ceil(count("*") / _TRIPS_PER_BUNDLE))
        .toDF("route", "shares")
    )
    bundled_trips = trips.join(
        prepare_for_skew_join(bundle_counts), expr("route_id <=> route")
    ).selectExpr(
        "trip_id",
        "days",
        "xxhash64(route_id, pmod(xxhash64(trip_id), shares)) AS bundle",
    )
    return (
        timetable.parse_stop_times(stop_times)
        .dropna(subset="stop_sequence")
        .fillna(-_UNREACHABLE_TIME, ["arrival", "departure"])
        .join(
            prepare_for_skew_join(network.get_clusters_by_stop_code(line_stops)),
            "stop_code",
        )
        .transform(share_out, row_count, "trip_id")
        .groupBy("trip_id")
        .agg(sort_array(collect_set(struct(*_CALL_COLUMNS))).alias("calls"))
        .join(bundled_trips, "trip_id")
        .select("bundle", "days", *(f"calls.{name}" for name in _CALL_COLUMNS))
        .transform(share_out, row_count, "bundle")
        .groupBy("bundle")
        .agg(collect_list(struct("days", *_CALL_COLUMNS)).alias("trips"))
        .withColumn("clusters", array_distinct(F.flatten("trips.cluster_code")))
        .selectExpr(
            "bundle",
            "clusters",
            "trips.days",
            "trips.stop_sequence AS sequences",
            "transform(flatten(trips.cluster_code), at -> int(array_position(clusters, at) - 1)) AS places",
            "flatten(trips.arrival) AS arrivals",
            "flatten(trips.departure) AS departures",
        )
    )


def _scan_trip_bundle(
    clusters: pa.Array,
    days: pa.ListArray,
    sequences: pa.ListArray,
    places: pa.Array,
    arrivals: pa.Array,
    departures: pa.Array,
    waiting: pa.StructArray,
) -> tuple:
    """Return the clusters, days and earliest arrivals one ride in this bundle from the ``waiting`` frontier."""
    frontier_cluster_idx, frontier_days, frontier_times = (
        field.to_numpy() for field in waiting.flatten()
    )
    search_days, day_idx = np.unique(frontier_days, return_inverse=True)
    ready_times = np.full(
        (len(clusters), len(search_days)), _UNREACHABLE_TIME, np.int32
    )
    ready_times[frontier_cluster_idx, day_idx] = frontier_times

    service_trip_idx, service_days = flatten(days)
    day_mask = np.isin(service_days, search_days)
    is_running = np.zeros((len(days), len(search_days)), bool)
    is_running[
        service_trip_idx[day_mask], np.searchsorted(search_days, service_days[day_mask])
    ] = True

    # The matrices have one row per call and one column per day. Each trip's times are offset below
    # the previous trip's, so a single cumulative minimum gives every trip's earliest boarding so far.
    trip_idx, stop_sequence = flatten(sequences)
    cluster_idx = places.to_numpy()
    arrival = np.c_[arrivals]
    departure = np.c_[departures]
    offset = trip_idx << 33
    boarding_times = (
        np.where(
            is_running[trip_idx] & (departure >= ready_times[cluster_idx]),
            departure,
            _UNREACHABLE_TIME,
        )
        - offset[:, None]
    )
    prev_call_idx = np.searchsorted(offset + stop_sequence, offset + stop_sequence) - 1
    earliest_boarding = (
        np.minimum.accumulate(boarding_times)[prev_call_idx] + offset[:, None]
    )
    alighting_times = np.where(
        (prev_call_idx >= 0)[:, None] & (arrival >= earliest_boarding),
        arrival,
        _UNREACHABLE_TIME,
    )

    sort_order = np.argsort(cluster_idx)
    earliest_arrivals = np.minimum.reduceat(
        alighting_times[sort_order],
        np.searchsorted(cluster_idx[sort_order], range(len(clusters))),
    )
    improved_cluster_idx, day_idx = np.nonzero(earliest_arrivals < ready_times)
    return (
        clusters.take(improved_cluster_idx),
        search_days[day_idx],
        earliest_arrivals[improved_cluster_idx, day_idx],
    )

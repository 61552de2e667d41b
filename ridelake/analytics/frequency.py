"""Stop-level service metrics: departure frequency and connections between routes.

Each stop time applies to every service date of its trip. To avoid materializing that cross product,
stop times are pre-aggregated per service, and dates are joined as bitmasks or a few representative days.
"""

from __future__ import annotations

import sys
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    collect_list,
    count,
    expr,
    lag,
    when,
)

from ridelake.functions.clocks import time_band
from ridelake.functions.dates import is_weekend
from ridelake.functions.values import null_to_zero
from ridelake.models import network, timetable
from ridelake.operators.packed import flatten, unpack
from ridelake.operators.skew import detect_hot_groups, share_out, prepare_for_skew_join
from ridelake.workspace import pin

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Each collected stop time stores one value per date, so the group size limit is lower than usual.
_MAX_COLLECTED_CALLS = 10_000
_CONNECTIONS_SCHEMA = """cluster_code string, service_date date,
    arrivals bigint, connected_arrivals bigint, connections bigint"""


def count_departures_by_band(
    stop_times: DataFrame, trips: DataFrame, dates: DataFrame
) -> DataFrame:
    """Count departures, routes and service days per stop and time band, for weekdays and weekends."""
    day_masks = timetable.build_service_day_bitmasks(
        dates, "service_id", is_weekend(col("service_date")).alias("weekend")
    )
    group_keys = ["stop_code", "weekend", "timelaps"]
    is_route_level = col("route_id").isNotNull()
    return (
        _get_departures(stop_times, trips)
        .groupBy(
            "stop_code",
            time_band(col("departure")).alias("timelaps"),
            "route_id",
            "service_id",
        )
        .count()
        .join(day_masks, "service_id")
        .groupingSets(
            [[*group_keys, "route_id"], [*group_keys, "stretch"]],
            *group_keys,
            "route_id",
            "stretch",
        )
        .agg(
            expr("sum(count * bit_count(days)) AS departures"),
            bit_or("days").alias("days"),
        )
        .groupBy(*group_keys)
        .agg(
            F.sum(when(is_route_level, col("departures"))).alias("departures"),
            count("route_id").alias("route_count"),
            F.sum(when(~is_route_level, bit_count("days"))).alias("day_count"),
        )
    )


def compute_headways(
    stop_times: DataFrame, trips: DataFrame, dates: DataFrame
) -> DataFrame:
    """Compute service span, maximum headway and expected wait for a random arrival, per route, stop and day."""
    active_services, date_mapping = timetable.group_dates_by_service_pattern(
        trips, dates, ["route_id"]
    )
    stop_day_keys = ["route_id", "stop_code", "typical_date"]
    departure_window = Window.partitionBy(*stop_day_keys).orderBy("departure")
    measures = {
        "departures": F.sum("count"),
        "first_departure": F.min("departure"),
        "last_departure": F.max("departure"),
        "max_gap": when(F.sum("count") > 1, null_to_zero(F.max("gap"))),
        "expected_wait": expr("sum(bigint(gap) * gap) / (2 * sum(gap))"),
    }
    return (
        _get_departures(stop_times, trips)
        .join(active_services, ["route_id", "service_id"])
        .groupBy(*stop_day_keys, "departure")
        .count()
        .withColumn("gap", col("departure") - lag("departure").over(departure_window))
        .groupBy(*stop_day_keys)
        .agg(*(measure.alias(name) for name, measure in measures.items()))
        .join(date_mapping, ["route_id", "typical_date"])
        .select("route_id", "stop_code", "service_date", *measures)
    )


def timed_connections(
    stop_times: DataFrame,
    trips: DataFrame,
    dates: DataFrame,
    line_stops: DataFrame,
    min_wait: int = 120,
    max_wait: int = 600,
) -> DataFrame:
    """Count transfers to other routes with a wait of ``min_wait`` to ``max_wait`` seconds, per cluster and day.

    Pairs are counted without being materialized: cumulative sums give the departures in each arrival's
    transfer window, minus those on the same route. A cluster's stop times are collected once and
    processed for all dates together, unless there are too many for one task.
    """
    row_count = stop_times.count()
    cluster_stop_times = pin(
        timetable.parse_stop_times(stop_times)
        .select("trip_id", "stop_sequence", "stop_code", "arrival", "departure")
        .transform(share_out, row_count, "trip_id")
        .distinct()
        .join(trips, "trip_id")
        .join(
            prepare_for_skew_join(network.get_clusters_by_stop_code(line_stops)),
            "stop_code",
        )
        .select("cluster_code", "service_id", "route_id", "arrival", "departure")
    )
    is_hub = detect_hot_groups(
        cluster_stop_times, ["cluster_code"], _MAX_COLLECTED_CALLS
    )
    clusters = (
        share_out(
            (
                cluster_stop_times
                if is_hub is None
                else cluster_stop_times.filter(~is_hub)
            ),
            row_count,
            "cluster_code",
        )
        .groupBy("cluster_code", "service_id", "route_id")
        .agg(
            collect_list("arrival").alias("arrivals"),
            collect_list("departure").alias("departures"),
        )
        .join(
            prepare_for_skew_join(timetable.collect_service_days(dates)), "service_id"
        )
        .transform(share_out, row_count, "cluster_code")
        .groupBy("cluster_code")
        .agg(expr("collect_list((route_id, days, arrivals, departures)) AS visits"))
    )
    counts = unpack(
        clusters, partial(_count_connections, min_wait, max_wait), _CONNECTIONS_SCHEMA
    )
    if is_hub is not None:
        counts = counts.union(
            _count_hub_connections(
                cluster_stop_times.filter(is_hub), dates, min_wait, max_wait
            )
        )
    return counts.filter("arrivals > 0")


def _count_connections(
    min_wait: int, max_wait: int, cluster_code: pa.Scalar, visits: pa.StructArray
) -> tuple:
    """Compute one cluster's daily connection counts from the times and dates of each route and service."""
    routes, days, arrivals, departures = visits.flatten()
    (
        (visit_idx, service_days),
        (arrival_visit_idx, arrival_times),
        (departure_visit_idx, departure_times),
    ) = map(flatten, (days, arrivals, departures))
    dates, date_idx = np.unique(service_days, return_inverse=True)
    service_mask = np.zeros((len(visits), len(dates)), np.int32)
    service_mask[visit_idx, date_idx] = 1

    def count_reachable_departures(
        arrival_times: np.ndarray, departure_times: np.ndarray
    ) -> np.ndarray:
        order = np.argsort(departure_times)
        prefix_sums = np.zeros((len(order) + 1, len(dates)), np.int32)
        np.cumsum(service_mask[departure_visit_idx[order]], axis=0, out=prefix_sums[1:])
        end_idx, start_idx = (
            np.searchsorted(departure_times[order], arrival_times + wait, "right")
            for wait in (max_wait, min_wait - 1)
        )
        return prefix_sums[end_idx] - prefix_sums[start_idx]

    # Add a large per-route time offset so that arrivals only match departures on the same route.
    route_offsets = (
        routes.dictionary_encode("encode").indices.to_numpy().astype(np.int64) << 33
    )
    same_route_counts = count_reachable_departures(
        arrival_times + route_offsets[arrival_visit_idx],
        departure_times + route_offsets[departure_visit_idx],
    )
    arrival_mask = service_mask[arrival_visit_idx]
    connections = (
        count_reachable_departures(arrival_times.astype(np.int64), departure_times)
        - same_route_counts
    ) * arrival_mask
    totals = (
        counts.sum(axis=0) for counts in (arrival_mask, connections > 0, connections)
    )
    return pa.repeat(cluster_code, len(dates)), dates, *totals


def _count_hub_connections(
    stop_times: DataFrame, dates: DataFrame, min_wait: int, max_wait: int
) -> DataFrame:
    """Count daily hub connections using windows with at most one row per second, regardless of route count."""
    events = pin(
        stop_times.selectExpr(
            "*", "posexplode(array(arrival, departure)) AS (leaves, second)"
        )
        .dropna(subset="second")
        .groupBy("cluster_code", "service_id", "route_id", "second")
        .agg(expr("sum(1 - leaves) AS arrivals"), F.sum("leaves").alias("departures"))
    )
    active_services, date_mapping = timetable.group_dates_by_service_pattern(
        events, dates, ["cluster_code"]
    )
    cluster_day_keys = ["cluster_code", "typical_date"]
    totals = [F.sum(name).alias(name) for name in ("arrivals", "departures")]

    def count_reachable_departures(*keys: str) -> Column:
        time_window = Window.partitionBy(*cluster_day_keys, *keys).orderBy("second")
        count_through_end, count_before_start = (
            F.sum("departures").over(
                time_window.rangeBetween(Window.unboundedPreceding, wait)
            )
            for wait in (max_wait, min_wait - 1)
        )
        return count_through_end - null_to_zero(count_before_start)

    # If any departures are reachable, a route has no connection only when it operates all of them.
    unconnected_arrivals = (
        "CASE onward WHEN 0 THEN arrivals WHEN most.own THEN most.arrivals ELSE 0 END"
    )
    return (
        events.join(active_services, ["cluster_code", "service_id"])
        .groupBy(*cluster_day_keys, "route_id", "second")
        .agg(*totals)
        .withColumn("own", count_reachable_departures("route_id"))
        .groupBy(*cluster_day_keys, "second")
        .agg(
            *totals,
            expr("sum(arrivals * own) AS same_route"),
            expr("max((own, arrivals)) AS most"),
        )
        .withColumn("onward", count_reachable_departures())
        .filter("arrivals > 0")
        .groupBy(*cluster_day_keys)
        .agg(
            F.sum("arrivals").alias("arrivals"),
            expr(f"sum(arrivals - {unconnected_arrivals}) AS connected_arrivals"),
            expr("sum(arrivals * onward - same_route) AS connections"),
        )
        .join(date_mapping, cluster_day_keys)
        .select(
            "cluster_code",
            "service_date",
            "arrivals",
            "connected_arrivals",
            "connections",
        )
    )


def _get_departures(stop_times: DataFrame, trips: DataFrame) -> DataFrame:
    departures = timetable.parse_stop_times(stop_times).select(
        "trip_id", "stop_sequence", "stop_code", "departure"
    )
    return departures.dropna().distinct().join(trips, "trip_id")

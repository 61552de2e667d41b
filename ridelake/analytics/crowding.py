"""Crowding reports on the occupancy extract, where an occupancy of 1 means a full vehicle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, expr, when

from ridelake.functions.values import first_match
from ridelake.operators.clustering import kmeans
from ridelake.workspace import pin

# Exclusive end time of each period of the day; all remaining slots count as night.
_PERIOD_ENDS = {"morning": "10:00", "midday": "16:00", "evening": "19:00"}
PERIODS = [*_PERIOD_ENDS, "night"]


def aggregate_by_line_and_slot(
    occupancy: DataFrame, crowding_threshold: float = 0.8
) -> DataFrame:
    """Aggregate occupancy by line direction and time slot, and identify the busiest stop."""
    slot_keys = ["route_direction", "time_slot"]
    return (
        _clean_occupancy(occupancy)
        .groupBy(*slot_keys, "stop_id")
        .agg(
            F.max("occupancy").alias("peak"),
            F.sum("occupancy").alias("total"),
            count("*").alias("readings"),
        )
        .groupBy(*slot_keys)
        .agg(
            count("*").alias("stop_count"),
            count_if(col("peak") >= crowding_threshold).alias("crowded_stops"),
            expr("sum(total) / sum(readings) AS mean_occupancy"),
            F.max("peak").alias("max_occupancy"),
            expr("min_by(stop_id, struct(-peak, stop_id)) AS busiest_stop_id"),
        )
    )


def cluster_crowding_profiles(occupancy: DataFrame, num_clusters: int = 4) -> DataFrame:
    """Cluster stop and direction pairs by their normalized daily occupancy profile using k-means."""
    period_conditions = {
        name: col("time_slot") < end for name, end in _PERIOD_ENDS.items()
    }
    period = first_match(period_conditions, otherwise=PERIODS[-1])
    total = sum(map(col, PERIODS))
    profiles = pin(
        _clean_occupancy(occupancy)
        .groupBy("stop_id", "route_direction")
        .agg(
            *(
                avg(when(period == name, col("occupancy"))).alias(name)
                for name in PERIODS
            )
        )
        .filter(total > 0)
        .withColumns({name: col(name) / total for name in PERIODS})
    )
    return profiles.withColumn("profile_group", kmeans(profiles, PERIODS, num_clusters))


def _clean_occupancy(occupancy: DataFrame) -> DataFrame:
    return occupancy.dropna(subset=["timeSlot", "occupancy"]).withColumnsRenamed(
        {"routeDirection": "route_direction", "timeSlot": "time_slot"}
    )

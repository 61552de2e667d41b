"""Interpolation of missing arrival and departure times in the timetable."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from ridelake.functions.geo import haversine_metres
from ridelake.functions.values import first_match, null_to_zero
from ridelake.models import network, timetable
from ridelake.operators.sequences import (
    CUMULATIVE_FRAME,
    GroupSizes,
    LastNonNullFold,
    LagFold,
    Sum,
    scan,
)


def interpolate_stop_times(stop_times: DataFrame, line_stops: DataFrame) -> DataFrame:
    """Return deduplicated stop times in seconds, with ``source`` recording how each was derived.

    If only one of arrival and departure is set, it is used for both. If neither is, the time is
    interpolated linearly by distance between the surrounding timed stops, falling back to stop count
    if that segment has a missing position or zero length. Times before a trip's first timed stop and
    after its last remain null.
    """
    stop_positions = network.get_positions_by_key(line_stops, "code").withColumnRenamed(
        "code", "stop_code"
    )
    trip_stops = timetable.parse_stop_times(stop_times).join(
        stop_positions, "stop_code", "left"
    )
    trip_stops = trip_stops.select(
        "trip_id", "stop_sequence", "stop_id", "arrival", "departure", "position"
    )
    arrival = coalesce("arrival", "departure")
    departure = coalesce("departure", "arrival")
    leg_metres = null_to_zero(haversine_metres(col("last_position"), col("position")))
    missing_position = isnull("position").cast("int")
    running_totals = {
        "calls": Sum(lit(1), CUMULATIVE_FRAME),
        "metres": Sum(leg_metres, CUMULATIVE_FRAME),
        "moves": Sum((leg_metres > 0).cast("int"), CUMULATIVE_FRAME),
        "gaps": Sum(missing_position, CUMULATIVE_FRAME),
    }
    timepoint = struct(
        arrival.alias("arrival"),
        departure.alias("departure"),
        missing_position.alias("own_gap"),
        *running_totals,
    )
    last_timepoint = LastNonNullFold(when(arrival.isNotNull(), timepoint))

    trip_sizes = GroupSizes.of(stop_times, ["trip_id"])
    passes = (
        {"last_position": LagFold("position")},
        running_totals,
        {"since": last_timepoint},
    )
    forward = scan(
        trip_stops,
        ["trip_id"],
        ["stop_sequence"],
        *passes,
        distinct=True,
        sized_by=trip_sizes,
    )
    with_bounds = scan(
        forward,
        ["trip_id"],
        [desc("stop_sequence")],
        {"until": last_timepoint},
        sized_by=trip_sizes,
    )

    source_conditions = {
        "given": isnotnull("arrival") & isnotnull("departure"),
        "copied": arrival.isNotNull(),
        "unknown": isnull("since") | isnull("until"),
        "by_distance": expr(
            "until.gaps = since.gaps - since.own_gap AND until.moves > since.moves"
        ),
    }
    fraction = expr("""if(source = 'by_distance',
        try_divide(metres - since.metres, until.metres - since.metres),
        (calls - since.calls) / (until.calls - since.calls))""")
    interpolated_time = (
        col("since.departure") + expr("until.arrival - since.departure") * fraction
    )
    return with_bounds.withColumn(
        "source", first_match(source_conditions, otherwise="by_order")
    ).select(
        "trip_id",
        "stop_sequence",
        "stop_id",
        coalesce(arrival.cast("double"), interpolated_time).alias("arrival_seconds"),
        coalesce(departure.cast("double"), interpolated_time).alias(
            "departure_seconds"
        ),
        "source",
    )

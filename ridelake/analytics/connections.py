"""Analysis of scheduled transfers between lines that are missed because of delays."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    dense_rank,
    explode,
    expr,
    floor,
    lit,
    when,
)

from ridelake.functions.values import null_to_zero
from ridelake.operators.sequences import UNBOUNDED_FRAME
from ridelake.operators.skew import (
    MAX_GROUP_ROWS,
    get_row_limit,
    get_shuffle_partitions,
)

_CLUSTER_DAY_KEYS = ["cluster_id", "service_day"]
_TIME_BUCKET_KEYS = [*_CLUSTER_DAY_KEYS, "stretch"]
_BLOCK_KEYS = [*_TIME_BUCKET_KEYS, "width", "block"]

# Time bucket size, in transfer windows. Larger buckets replicate fewer rows; smaller ones reduce hub skew.
_WINDOWS_PER_BUCKET = 3


def missed_connections(
    passages: DataFrame, min_wait: int = 120, max_wait: int = 600
) -> DataFrame:
    """Count scheduled and missed transfers to other lines, per cluster and arriving line.

    A transfer is scheduled if the other vehicle is due ``min_wait`` to ``max_wait`` seconds later,
    and missed if it actually arrived less than ``min_wait`` seconds later.

    Pairs are counted without being materialized. One shuffle partitions the data by cluster, day and
    time bucket. Each bucket's scheduled times are then split into power-of-two blocks, up to the width
    its arrivals need. Each vehicle is added to one block per width, and each arrival queries the few
    blocks covering its transfer window for the number of vehicles that came too early. This keeps the
    cost linear even for busy clusters. Only the blocks of skewed buckets are shuffled again, to spread
    them across tasks.
    """
    widths = [1 << power for power in range((max_wait - min_wait + 1).bit_length())]
    vehicles = _assign_time_buckets(passages, min_wait, max_wait)
    # Each vehicle explodes into about two rows per width.
    is_skewed = col("stretch_rows") * 2 * len(widths) > get_row_limit(
        passages, MAX_GROUP_ROWS
    )
    regular_blocks, skewed_blocks = (
        _explode_to_blocks(
            _add_transfer_ranges(vehicles.filter(condition), min_wait, max_wait),
            widths,
            min_wait,
        )
        for condition in (~is_skewed, is_skewed)
    )
    return (
        _count_transfers(regular_blocks)
        .union(
            _count_transfers(
                skewed_blocks.repartition(
                    get_shuffle_partitions(passages), *_BLOCK_KEYS
                )
            )
        )
        .groupBy("cluster_id", "line_id")
        .agg(
            F.sum("vehicles").alias("arrivals"),
            expr("sum(if(missed > 0, vehicles, 0)) AS disrupted_arrivals"),
            expr("sum(vehicles * connections) AS connections"),
            expr("sum(vehicles * missed) AS missed"),
        )
        .withColumn("missed_share", col("missed") / col("connections"))
    )


def _assign_time_buckets(
    passages: DataFrame, min_wait: int, max_wait: int
) -> DataFrame:
    """Assign each vehicle to its own time bucket (``arrives``) and any other with a possible transfer to it."""
    bucket_seconds = _WINDOWS_PER_BUCKET * max(max_wait - min_wait + 1, 1)
    own_bucket, *feeder_buckets = (
        floor((col("planned") - wait) / bucket_seconds)
        for wait in (0, min_wait, max_wait)
    )
    # Use the same ordering as the downstream windows so that they all share one sort.
    bucket_window = (
        Window.partitionBy(*_TIME_BUCKET_KEYS)
        .orderBy("planned")
        .rowsBetween(*UNBOUNDED_FRAME)
    )
    return (
        passages.selectExpr(
            *_CLUSTER_DAY_KEYS,
            "line_id",
            "bigint(scheduled_arrival) AS planned",
            "planned + delay AS actual",
        )
        .withColumn(
            "stretch", explode(array_distinct(array(own_bucket, *feeder_buckets)))
        )
        # Rows fan out after this shuffle, so AQE must not coalesce its partitions by size.
        .repartition(get_shuffle_partitions(passages), *_TIME_BUCKET_KEYS)
        .groupBy(*_TIME_BUCKET_KEYS, "line_id", "planned", "actual")
        .agg(count("*").alias("vehicles"))
        .withColumn("arrives", col("stretch") == own_bucket)
        .withColumn("stretch_rows", count("*").over(bucket_window))
    )


def _add_transfer_ranges(
    vehicles: DataFrame, min_wait: int, max_wait: int
) -> DataFrame:
    """Add a zero-based ``position`` per distinct scheduled time in a bucket, and each arrival's transfer range.

    An arrival can transfer to positions from ``span_start`` (inclusive) to ``span_end`` (exclusive).
    """
    bucket_window = Window.partitionBy(*_TIME_BUCKET_KEYS)
    ordered_window = bucket_window.orderBy("planned")

    def first_position_after(wait: int) -> Column:
        last_position = F.max("position").over(
            ordered_window.rangeBetween(Window.unboundedPreceding, wait)
        )
        return when(col("arrives"), null_to_zero(last_position + 1))

    return (
        vehicles.withColumn("position", dense_rank().over(ordered_window) - 1)
        .withColumns(
            {
                "span_start": first_position_after(min_wait - 1),
                "span_end": first_position_after(max_wait),
            }
        )
        .withColumn(
            "longest_span",
            F.max(col("span_end") - col("span_start")).over(bucket_window),
        )
    )


def _explode_to_blocks(
    vehicles: DataFrame, widths: list[int], min_wait: int
) -> DataFrame:
    """Emit one row per block that contains a vehicle (``entered``) and one per block that its arrival queries."""
    start = "ceil(span_start / width)"
    end = "floor(span_end / width)"
    # Query a block only if its parent block (twice the width) extends beyond the range.
    stack_expr = f"""stack(3,
        floor(position / width), actual, vehicles,
        if({start} < {end} AND {start} % 2 != 0, {start}, NULL), actual + {min_wait - 1}, 0L,
        if({start} < {end} AND {end} % 2 != 0, {end} - 1, NULL), actual + {min_wait - 1}, 0L
    ) AS (block, moment, entered)"""
    return (
        vehicles.withColumn("width", explode(lit(widths)))
        .filter("width <= longest_span")
        .selectExpr("*", stack_expr)
        .dropna(subset="block")
    )


def _count_transfers(blocks: DataFrame) -> DataFrame:
    """Count scheduled ``connections`` and ``missed`` ones for each arrival with at least one connection."""

    def count_other_line_vehicles(frame_end: int) -> Column:
        block_window, line_window = (
            Window.partitionBy(*_BLOCK_KEYS, *line_keys).orderBy("moment")
            for line_keys in ([], ["line_id"])
        )
        frame = Window.unboundedPreceding, frame_end
        vehicle_count = F.sum("entered")
        return vehicle_count.over(
            block_window.rangeBetween(*frame)
        ) - vehicle_count.over(line_window.rangeBetween(*frame))

    counts = {
        "connections": count_other_line_vehicles(Window.unboundedFollowing),
        "missed": count_other_line_vehicles(0),
    }
    return (
        blocks.withColumns(counts)
        .filter("entered = 0 AND connections > 0")
        .groupBy(*_TIME_BUCKET_KEYS, "line_id", "position", "moment", "vehicles")
        .agg(*(F.sum(name).alias(name) for name in counts))
    )

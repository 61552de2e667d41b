"""Streaming delay metrics from the arrival history, per passage, line and municipality."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, lit, pmod, window

from ridelake.functions.dates import (
    DAY_SECONDS,
    HALF_HOUR_SECONDS,
    HOUR_SECONDS,
    floor_time,
)
from ridelake.models import passages
from ridelake.streaming.base import RunningAggregate, to_epoch_day
from ridelake.workspace import pin

_TOTALS_SCHEMA = (
    "readings bigint, late_readings bigint, total_delay bigint, max_delay int"
)


class LatestDelays(RunningAggregate):
    """The first and latest observed delay for each passage."""

    schema = f"""{passages.PASSAGE_SCHEMA},
        first_seen timestamp, first_delay int, last_seen timestamp, delay int"""

    def select(self, stream_df: DataFrame) -> DataFrame:
        return passages.readings_to_spans(passages.live_readings(stream_df))

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return self.combine(batch_df)

    def combine(self, df: DataFrame) -> DataFrame:
        return passages.merge_spans(df)

    def partition(self) -> Column:
        # The feed can send any service_day. Modulo 4096 days (about 11 years) caps the partition count.
        return pmod(floor(col("service_day") / DAY_SECONDS), lit(4096))


class LineDelayWindows(RunningAggregate):
    """Delay metrics per line over two-hour windows that slide every 30 minutes."""

    schema = f"line_id string, window_start timestamp, window_end timestamp, {_TOTALS_SCHEMA}"

    def select(self, stream_df: DataFrame) -> DataFrame:
        half_hour = floor_time(col("call_timestamp"), HALF_HOUR_SECONDS).alias(
            "half_hour"
        )
        return passages.live_readings(stream_df).select(
            "line_id", half_hour, *_initial_totals()
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        # Pre-aggregate by half hour to avoid replicating every reading into four windows.
        windowed_df = _aggregate_totals(batch_df, "line_id", "half_hour").select(
            "*", window("half_hour", "2 hours", "30 minutes")
        )
        bounds = {"window_start": col("window.start"), "window_end": col("window.end")}
        return self.combine(windowed_df.withColumns(bounds))

    def combine(self, df: DataFrame) -> DataFrame:
        return _aggregate_totals(df, "line_id", "window_start", "window_end")

    def partition(self) -> Column:
        return to_epoch_day("window_start")

    def read(self) -> DataFrame:
        return _with_mean_delay(self.table.read())


class CityDelays(RunningAggregate):
    """Hourly delay metrics per municipality. A stop counts in every city it maps to in ``dim_stop``."""

    schema = f"city_code string, hour_start timestamp, {_TOTALS_SCHEMA}"

    def __init__(self, spark: SparkSession, root: str, dim_stop: DataFrame):
        super().__init__(spark, root)
        self._cities = pin(dim_stop.select("stop_id", "city_code").distinct())

    def select(self, stream_df: DataFrame) -> DataFrame:
        hour = floor_time(col("call_timestamp"), HOUR_SECONDS).alias("hour_start")
        return passages.live_readings(stream_df).select(
            "stop_id", hour, *_initial_totals()
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        enriched_df = _aggregate_totals(batch_df, "stop_id", "hour_start").join(
            self._cities, "stop_id", "left"
        )
        return self.combine(enriched_df.fillna("UNKNOWN", "city_code"))

    def combine(self, df: DataFrame) -> DataFrame:
        return _aggregate_totals(df, "city_code", "hour_start")

    def partition(self) -> Column:
        return to_epoch_day("hour_start")

    def read(self) -> DataFrame:
        return _with_mean_delay(self.table.read()).drop("max_delay")


def _initial_totals() -> list[Column]:
    delay = col("arrival_delay")
    return [
        lit(1).alias("readings"),
        (delay > passages.LATE_THRESHOLD_SECONDS).cast("int").alias("late_readings"),
        delay.alias("total_delay"),
        delay.alias("max_delay"),
    ]


def _aggregate_totals(totals: DataFrame, *keys: str) -> DataFrame:
    sums = (
        F.sum(name).alias(name) for name in ("readings", "late_readings", "total_delay")
    )
    return totals.groupBy(*keys).agg(*sums, F.max("max_delay").alias("max_delay"))


def _with_mean_delay(totals: DataFrame) -> DataFrame:
    renamed_df = totals.withColumnRenamed("total_delay", "mean_delay")
    return renamed_df.withColumn("mean_delay", col("mean_delay") / col("readings"))

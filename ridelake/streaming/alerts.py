"""Alerts derived from the arrival history: disruption episodes and forecast revisions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    collect_list,
    count,
    explode,
    expr,
    floor,
    lit,
    sequence,
    timestamp_seconds,
    unix_micros,
    when,
)

from ridelake.functions.dates import DAY_SECONDS, SECOND_MICROS, period_number
from ridelake.models.passages import PASSAGE_KEYS, PASSAGE_SCHEMA, live_readings
from ridelake.operators.sequences import PRECEDING_FRAME, UNBOUNDED_FRAME
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming.base import (
    IncrementalTable,
    to_epoch_day,
    collect_partition_values,
)
from ridelake.workspace import Scratch

SEVERE_DELAY_SECONDS = 600
REVISION_THRESHOLD_SECONDS = 120
# Readings at most 1.5 poll intervals apart are treated as consecutive.
MAX_GAP_SECONDS = 45 * 60

# Larger buckets replicate fewer readings; smaller ones spread a hot passage key across more tasks.
_SLOTS_PER_BUCKET = 4


class DisruptionEpisodes(IncrementalTable):
    """Sessionises each line's severe delays into episodes. Late-arriving data may merge two episodes.

    State is stored per episode and cluster so that the distinct cluster count can be recomputed
    after a merge. Episodes are partitioned by end day, and a batch rewrites only the partitions
    containing an episode close in time to one of its readings.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        episode_schema = (
            "line_id string, started_at timestamp, ended_at timestamp, readings bigint"
        )
        self._by_cluster = self._open(
            "by_cluster", f"{episode_schema}, cluster_id string, max_delay int"
        )
        self.table = self._open(
            "table", f"{episode_schema}, cluster_count bigint, max_delay int"
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        severe_delays = live_readings(stream_df).filter(
            col("arrival_delay") > SEVERE_DELAY_SECONDS
        )
        return severe_delays.select(
            "line_id", "cluster_id", "call_timestamp", "arrival_delay"
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return (
            batch_df.groupBy("line_id", "cluster_id", _to_time_slot("call_timestamp"))
            .agg(
                F.min("call_timestamp").alias("started_at"),
                F.max("call_timestamp").alias("ended_at"),
                count("*").alias("readings"),
                F.max("arrival_delay").alias("max_delay"),
            )
            .drop("slot")
        )

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        days = collect_partition_values(updates_df, to_epoch_day("started_at"))
        if not days:
            return

        padded_days = explode(
            sequence(to_epoch_day("started_at") - 1, to_epoch_day("ended_at") + 1)
        ).alias("day")
        episode_days = explode(
            sequence(to_epoch_day("started_at"), to_epoch_day("ended_at"))
        ).alias("day")
        keys_df = updates_df.select("line_id", padded_days).distinct()
        end_day = to_epoch_day("ended_at")

        def find_affected_days(table: VersionedTable) -> set[int]:
            candidates = {day for day in table.partitions if day >= min(days) - 1}
            starts_before_cutoff = col("started_at") < timestamp_seconds(
                lit((max(days) + 2) * DAY_SECONDS)
            )
            spans = (
                table.read(candidates)
                .filter(starts_before_cutoff)
                .select("line_id", "ended_at", episode_days)
            )
            return (
                collect_partition_values(
                    spans.join(keys_df, keys_df.columns, "semi"), end_day
                )
                if candidates
                else set()
            )

        affected_days = find_affected_days(self._by_cluster)
        partial_episodes = updates_df.unionByName(self._by_cluster.read(affected_days))
        self._by_cluster.commit(
            _merge_episodes(partial_episodes), end_day, affected_days, batch_id
        )
        # Recompute from both tables, since a replayed batch may already be committed to _by_cluster.
        stale_days = find_affected_days(self._by_cluster) | find_affected_days(
            self.table
        )
        episodes = (
            self._by_cluster.read(stale_days)
            .groupBy("line_id", "started_at", "ended_at")
            .agg(*_episode_aggregates(), count("*").alias("cluster_count"))
        )
        self.table.commit(episodes, end_day, stale_days, batch_id)

    def read(self) -> DataFrame:
        return self.table.read()


class ForecastRevisions(IncrementalTable):
    """Detects large forecast changes between readings of a passage at most ``MAX_GAP_SECONDS`` apart.

    Each pair of readings is emitted exactly once, by the batch that completes the pair.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self._seen = self._open("seen", f"{PASSAGE_SCHEMA}, seen timestamp, delay int")
        self.table = self._open(
            "table",
            f"""{PASSAGE_SCHEMA}, earlier_seen timestamp, earlier_delay int, later_seen timestamp,
            later_delay int, revision bigint""",
        )

    def select(self, stream_df: DataFrame) -> DataFrame:
        return live_readings(stream_df).selectExpr(
            *PASSAGE_KEYS, "call_timestamp AS seen", "arrival_delay AS delay"
        )

    def condense(self, batch_df: DataFrame) -> DataFrame:
        return batch_df.distinct()

    def merge(self, updates_df: DataFrame, batch_id: int) -> None:
        stored_days = self._seen.partitions
        days = (
            collect_partition_values(updates_df, to_epoch_day("seen"))
            if stored_days
            else set()
        )
        lookup_days = stored_days & {
            day + offset for day in days for offset in (-1, 0, 1)
        }
        if lookup_days:
            with Scratch(self._spark) as scratch:
                self._commit(
                    scratch.pin(
                        _with_neighbours(updates_df, self._seen.read(lookup_days))
                    ),
                    batch_id,
                )
        else:
            self._commit(updates_df.withColumn("is_new", lit(True)), batch_id)

    def read(self) -> DataFrame:
        return self.table.read()

    def _commit(self, readings: DataFrame, batch_id: int) -> None:
        # Commit alerts first so that, after a failure between commits, the replayed readings are still new.
        self.table.commit(
            _find_revisions(readings), to_epoch_day("later_seen"), version=batch_id
        )
        self._seen.commit(
            readings.filter("is_new"), to_epoch_day("seen"), version=batch_id
        )


def _to_time_slot(timestamp_col: str) -> Column:
    """Return the slot index. Timestamps within the maximum gap fall in the same or adjacent slots."""
    return period_number(col(timestamp_col), MAX_GAP_SECONDS).alias("slot")


def _is_within_max_gap(earlier: Column | str, later: Column | str) -> Column:
    return unix_micros(later) - unix_micros(earlier) <= MAX_GAP_SECONDS * SECOND_MICROS


def _episode_aggregates() -> list[Column]:
    return [F.sum("readings").alias("readings"), F.max("max_delay").alias("max_delay")]


def _merge_episodes(partial_episodes: DataFrame) -> DataFrame:
    """Merge each line's partial episodes.

    Timestamps in one slot are always within the maximum gap, so only one row per slot is sorted.
    """
    partial_episodes = partial_episodes.select("*", _to_time_slot("started_at"))
    line_window = Window.partitionBy("line_id").orderBy("slot")
    continues_episode = _is_within_max_gap(
        F.max("end").over(line_window.rowsBetween(*PRECEDING_FRAME)), "start"
    )
    episode_start = when(continues_episode, None).otherwise(col("start"))
    episodes = (
        partial_episodes.groupBy("line_id", "slot")
        .agg(F.min("started_at").alias("start"), F.max("ended_at").alias("end"))
        .withColumn("started_at", F.max(episode_start).over(line_window))
        .withColumn(
            "ended_at", F.max("end").over(Window.partitionBy("line_id", "started_at"))
        )
    )
    return (
        partial_episodes.drop("started_at", "ended_at")
        .join(episodes, ["line_id", "slot"])
        .groupBy("line_id", "started_at", "ended_at", "cluster_id")
        .agg(*_episode_aggregates())
    )


def _slot_to_bucket(slot: Column) -> Column:
    return floor(slot / _SLOTS_PER_BUCKET)


def _explode_buckets(first_slot: Column, last_slot: Column) -> Column:
    """Explode a slot range into one row per time bucket (``stretch``) that it overlaps."""
    return explode(
        sequence(_slot_to_bucket(first_slot), _slot_to_bucket(last_slot))
    ).alias("stretch")


def _with_neighbours(batch_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    """Union a batch with stored readings close in time, deduplicate, and add an ``is_new`` flag."""
    slot = _to_time_slot("seen")
    keys_df = batch_df.select(*PASSAGE_KEYS, _explode_buckets(slot - 1, slot + 1))
    neighbours = stored_df.withColumn("stretch", _slot_to_bucket(slot)).join(
        keys_df, keys_df.columns, "semi"
    )
    return (
        batch_df.withColumn("is_new", lit(True))
        .unionByName(neighbours.drop("stretch").withColumn("is_new", lit(False)))
        .groupBy(*batch_df.columns)
        .agg(bool_and("is_new").alias("is_new"))
    )


def _find_revisions(readings: DataFrame) -> DataFrame:
    """Return revisions involving a new reading. Each pair is matched in its later reading's bucket."""
    slot = col("slot")
    earlier_reading = expr(
        "struct(seen AS earlier_seen, delay AS earlier_delay, is_new AS earlier_is_new)"
    )
    slot_window = Window.partitionBy(*PASSAGE_KEYS, "stretch").orderBy(slot)
    bucket_window = slot_window.rowsBetween(*UNBOUNDED_FRAME)
    delay_range = F.max("delay").over(bucket_window).cast("long") - F.min("delay").over(
        bucket_window
    )
    return (
        readings.select("*", _to_time_slot("seen"))
        .select("*", _explode_buckets(slot, slot + 1))
        .withColumn("widest_jump", delay_range)
        .filter(col("widest_jump") >= REVISION_THRESHOLD_SECONDS)
        .withColumn(
            "candidates",
            collect_list(earlier_reading).over(slot_window.rangeBetween(-1, 0)),
        )
        .filter(col("stretch") == _slot_to_bucket(slot))
        .selectExpr(
            *PASSAGE_KEYS,
            "inline(candidates)",
            "seen AS later_seen",
            "delay AS later_delay",
            "is_new",
        )
        .filter("is_new OR earlier_is_new")
        .filter(
            expr("earlier_seen < later_seen")
            & _is_within_max_gap("earlier_seen", "later_seen")
        )
        .withColumn("revision", col("later_delay").cast("long") - col("earlier_delay"))
        .filter(F.abs("revision") >= REVISION_THRESHOLD_SECONDS)
    )

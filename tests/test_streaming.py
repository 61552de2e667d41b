"""Streaming results must match batch results regardless of input order, micro-batch boundaries or failures."""

from datetime import datetime, timedelta, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from ridelake.plans import streams
from ridelake.plans.sql import build_statement
from ridelake.schemas import RAW_TABLE_SCHEMAS
from ridelake.sources.tables import stream_table
from ridelake.sources.versioned import VersionedTable
from ridelake.streaming.alerts import DisruptionEpisodes, ForecastRevisions
from ridelake.streaming.delays import LatestDelays
from tests.support import make_arrow_table, assert_matches_sql, assert_rows_equal, table

SOURCES = {
    "stream_realtime_arrivals": "realtime_responses",
    "stream_feed_health": "realtime_responses",
    "stream_passage_upsert": "realtime_log",
    "stream_line_delay_windows": "realtime_log",
    "stream_city_delays": "realtime_log",
    "stream_disruption_episodes": "realtime_log",
    "stream_forecast_revisions": "realtime_log",
}
MIDNIGHT = datetime(2022, 1, 11)


@pytest.mark.parametrize("name", SOURCES)
def test_stream_matches_batch_after_out_of_order_input_and_crash(
    spark, rough_dir, tmp_path, monkeypatch, name
):
    source_table = SOURCES[name]
    output_dir = str(tmp_path / "output")
    for other_table in RAW_TABLE_SCHEMAS.keys() - {source_table}:
        (tmp_path / f"{other_table}.parquet").symlink_to(
            f"{rough_dir}/{other_table}.parquet"
        )
    landing_dir = tmp_path / f"{source_table}.parquet"
    landing_dir.mkdir()
    rows = pq.read_table(f"{rough_dir}/{source_table}.parquet")
    original_commit = VersionedTable.commit

    def commit_then_crash(*args, **kwargs):
        original_commit(*args, **kwargs)
        raise OSError("lost just after a commit")

    for part in range(3):
        pq.write_table(
            rows.take(list(range(part, len(rows), 3))), landing_dir / f"{part}.parquet"
        )
        if part == 1 and name != "stream_realtime_arrivals":
            with monkeypatch.context() as patch, pytest.raises(
                StreamingQueryException, match="lost"
            ):
                patch.setattr(VersionedTable, "commit", commit_then_crash)
                getattr(streams, name)(spark, str(tmp_path), output_dir)
        else:
            result_df = getattr(streams, name)(spark, str(tmp_path), output_dir)
    assert_matches_sql(result_df, build_statement(name), rough_dir)


def timestamp_at(minutes):
    return MIDNIGHT + timedelta(minutes=minutes)


def make_observation(minutes, delay, cluster_id="A"):
    return {
        "call_timestamp": timestamp_at(minutes).replace(tzinfo=timezone.utc),
        "cluster_id": cluster_id,
        "pattern_id": "N:1:0",
        "stop_id": "S",
        "trip_id": "T",
        "service_day": 0,
        "scheduled_arrival": 0,
        "realtime": True,
        "arrival_delay": delay,
    }


def absorb(spark, sink, batch_id, *observations):
    sink.absorb(sink.select(table(spark, "realtime_log", *observations)), batch_id)
    return sink.read()


def test_late_observation_merges_episodes_across_midnight(spark, tmp_path):
    episodes = DisruptionEpisodes(spark, str(tmp_path))
    initial_rows = [
        make_observation(-50, 700),
        make_observation(40, 900, "B"),
        make_observation(85.001, 601),
        make_observation(0, 600),
    ]
    assert absorb(spark, episodes, 0, *initial_rows).count() == 3
    assert absorb(spark, episodes, 1, make_observation(0, 5)).count() == 3
    assert_rows_equal(
        absorb(
            spark, episodes, 2, make_observation(-5, 800), make_observation(-5, 800)
        ).drop("line_id"),
        [
            (timestamp_at(-50), timestamp_at(40), 4, 2, 900),
            (timestamp_at(85.001), timestamp_at(85.001), 1, 1, 601),
        ],
    )


def test_late_observation_rewrites_only_affected_date_partitions(spark, tmp_path):
    episodes = DisruptionEpisodes(spark, str(tmp_path))
    minutes_per_day = 24 * 60
    long_episode = [
        make_observation(minutes, 700) for minutes in range(0, 4 * minutes_per_day, 40)
    ]
    absorb(
        spark,
        episodes,
        0,
        *long_episode,
        *(make_observation(day * minutes_per_day, 700) for day in range(5, 12)),
    )
    result_df = absorb(spark, episodes, 1, make_observation(-10, 900))
    assert_rows_equal(
        result_df.select("started_at", "readings"),
        [
            (timestamp_at(-10), 145),
            *((timestamp_at(day * minutes_per_day), 1) for day in range(5, 12)),
        ],
    )
    assert [
        len(list(tmp_path.glob(f"{name}/data/1-*/part=*")))
        for name in ("table", "by_cluster")
    ] == [1, 1]


def test_late_observation_is_paired_with_both_neighbours_exactly_once(spark, tmp_path):
    revisions = ForecastRevisions(spark, str(tmp_path))
    assert absorb(
        spark,
        revisions,
        0,
        make_observation(-50, 0),
        make_observation(40, 0),
        make_observation(40.001, 1),
    ).isEmpty()
    for batch_id in (1, 1, 2):
        alerts_df = absorb(
            spark,
            revisions,
            batch_id,
            make_observation(-5, 120),
            make_observation(-50, 0),
        )
        assert_rows_equal(
            alerts_df.select("earlier_seen", "later_seen", "revision"),
            [
                (timestamp_at(-50), timestamp_at(-5), 120),
                (timestamp_at(-5), timestamp_at(40), -120),
            ],
        )


def test_stream_with_trigger_interval_processes_new_files(spark, tmp_path):
    landing_dir = tmp_path / "realtime_log.parquet"
    landing_dir.mkdir()
    delays = LatestDelays(spark, str(tmp_path / "output"))
    query = delays.start(
        stream_table(spark, str(tmp_path), "realtime_log"), interval="200 milliseconds"
    )
    try:
        for part, rows in enumerate(
            [
                [make_observation(30, 5), make_observation(30, 9)],
                [make_observation(0, 70), make_observation(0, 60)],
            ]
        ):
            staged_file = tmp_path / f"{part}.parquet"
            pq.write_table(make_arrow_table("realtime_log", rows), staged_file)
            staged_file.rename(landing_dir / staged_file.name)
            query.processAllAvailable()
    finally:
        query.stop()
    result_df = delays.read().select("first_seen", "first_delay", "last_seen", "delay")
    assert_rows_equal(result_df, [(timestamp_at(0), 70, timestamp_at(30), 9)])

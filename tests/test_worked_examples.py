"""Tests with hand-computed results based on each report's requirements, to catch bugs shared by the code and SQL."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest

from ridelake.cli import discover_jobs
from tests.support import assert_rows_equal, executed_plans, write_tables

MONDAY = date(2022, 1, 10)
MIDNIGHT = datetime(2022, 1, 10)
SERVICE_DAY = int(MIDNIGHT.replace(tzinfo=timezone.utc).timestamp())
MONDAY_SERVICE_DATES = [("S", 20220110)]
OD_MATRIX_HEADER = "Matrice montée / descente"
PEAK = "06H45-08H45"
EVENING = "15H30-18H30"
NIGHT = "21H00-02H00"


@pytest.fixture
def run(spark, tmp_path):
    return lambda job_name, **tables: discover_jobs()[job_name](
        spark, write_tables(tmp_path, **tables)
    )


def make_stop_times(trip_id, *stops, first=1):
    """Build stop_times rows from (stop_id, time) or (stop_id, arrival_time, departure_time) tuples."""
    return [
        (trip_id, stop[0], stop[1], stop[-1], sequence)
        for sequence, stop in enumerate(stops, first)
    ]


def timestamp_at(minutes):
    return MIDNIGHT + timedelta(minutes=minutes)


def make_observation(scheduled, delay, poll_minute=0, line="1", **overrides):
    return {
        "call_timestamp": timestamp_at(poll_minute),
        "cluster_id": "C",
        "pattern_id": f"N:{line}:0",
        "stop_id": "S",
        "trip_id": f"N:{scheduled}",
        "service_day": SERVICE_DAY,
        "scheduled_arrival": scheduled,
        "realtime": True,
        "arrival_delay": delay,
        **overrides,
    }


def workbook(sheets, path="1.xls"):
    toc_rows = [
        (path, "SOMMAIRE", row_index, [name]) for row_index, name in enumerate(sheets)
    ]
    return toc_rows + [
        (path, name, row_index, cells)
        for name in sheets
        for row_index, cells in enumerate(sheets[name], 6)
    ]


BANDED_DEMAND = workbook(
    {
        band: [[OD_MATRIX_HEADER, "B", "Total"], ["A", "90"]]
        for band in ("MD", "MD-PPM", "MD-PPS")
    }
)


def test_trip_summary_handles_sequence_offsets_and_irregular_time_formats(run):
    stop_times = make_stop_times(
        "from 0",
        ("1", "9:50:00"),
        ("2", "10:00:00", "10:01:00"),
        ("3", "10:05:00"),
        first=0,
    )
    stop_times += make_stop_times(
        "from 2", ("7", "8h15"), ("8", "08:20:00"), ("9", "08:30:00"), first=2
    )
    assert_rows_equal(
        run("trip_summary", stop_times=stop_times),
        [
            ("from 0", "0001", "0003", "9:50:00", "10:05:00", 3, 60, 900, 420.0),
            ("from 2", "0007", "0009", "08:20:00", "08:30:00", 3, 0, 600, 600.0),
        ],
    )


def test_dropped_stops_audit_reports_drop_reason(run):
    city_by_stop = {
        "kept": "ÉVRY",
        "a": "Evry ",
        "b": "Nocode",
        "c": "Atlantis",
        "d": None,
    }
    stops = [
        {"id": stop, "city": city, "line_id": "L"}
        for stop, city in city_by_stop.items()
    ]
    result_df = run(
        "dropped_stops_audit",
        line_stops=stops,
        cities=[("01", "Évry"), (None, "Nocode")],
    )
    assert_rows_equal(
        result_df.drop("city", "line_count"),
        [
            ("a", "misspelt_city", "01"),
            ("b", "city_without_code", None),
            ("c", "unknown_city", None),
            ("d", "no_city", None),
        ],
    )


def test_timed_connections_require_different_route_within_transfer_window(run):
    # A1 connects to B2 and B3, and A2 to B3 and B4. Route B arrivals only match same-route departures.
    times = {
        "A1": "8:00:00",
        "A2": "8:03:00",
        "B1": "8:01:59",
        "B2": "8:02:00",
        "B3": "8:10:00",
        "B4": "8:10:01",
    }
    result_df = run(
        "timed_connections",
        stop_times=[
            row
            for trip, time in times.items()
            for row in make_stop_times(trip, ("1", time))
        ],
        trips=[(trip, trip[0], "S") for trip in times],
        calendar_dates=MONDAY_SERVICE_DATES,
        line_stops=[{"code": "0001", "cluster": "Hub"}],
    )
    assert_rows_equal(result_df, [("Hub", MONDAY, 6, 2, 4)])


def test_timed_connections_partition_large_hub_by_route(spark, run):
    routes = [str(i) for i in range(20_000)]
    with executed_plans(spark) as plans:
        result_df = run(
            "timed_connections",
            stop_times=[(route, "1", "8:00:00", "8:05:00", 1) for route in routes],
            trips=[(route, route, "S") for route in routes],
            calendar_dates=MONDAY_SERVICE_DATES,
            line_stops=[{"code": "0001", "cluster": "Hub"}],
        )
        assert_rows_equal(result_df, [("Hub", MONDAY, 20_000, 20_000, 20_000 * 19_999)])
    shuffles = [
        line
        for line in plans[-1].splitlines()
        if "hashpartitioning" in line and "typical_date" in line
    ]
    assert any("route_id" in line and "second" not in line for line in shuffles)


def test_peak_vehicles_treats_back_to_back_trips_as_non_overlapping(run):
    intervals = {
        "a": ("1:00:00", "2:00:00"),
        "b": ("2:00:00", "4:00:00"),
        "c": ("3:00:00", "5:00:00"),
    }
    result_df = run(
        "peak_vehicles",
        stop_times=[
            row
            for trip, (start, end) in intervals.items()
            for row in make_stop_times(trip, ("1", start), ("2", end))
        ],
        trips=[(trip, "R", "S") for trip in intervals],
        calendar_dates=MONDAY_SERVICE_DATES,
    )
    assert_rows_equal(result_df, [("R", MONDAY, 3, 5 * 3600, 2, 3 * 3600)])


def test_uneven_headways_increase_expected_wait(run):
    times = ["23:50:00", "24:00:00", "24:30:00"]
    result_df = run(
        "scheduled_headways",
        stop_times=[
            row for time in times * 2 for row in make_stop_times(time, ("1", time))
        ],
        trips=[(time, "R", "S") for time in times],
        calendar_dates=MONDAY_SERVICE_DATES,
    )
    assert_rows_equal(
        result_df, [("R", "0001", MONDAY, 3, 85_800, 88_200, 1800, 750.0)]
    )


def test_departures_are_grouped_by_time_band_and_service_day_type(run):
    result_df = run(
        "stop_departures_by_band",
        stop_times=[
            *make_stop_times("a", ("1", "06:45:00")),
            *make_stop_times("b", ("1", "08:44:59")),
            *make_stop_times("c", ("1", "25:00:00")),
        ],
        trips=[("a", "R", "S"), ("b", "Q", "S"), ("c", "R", "W")],
        calendar_dates=[("S", 20220110), ("S", 20220111), ("W", 20220109)],
    )
    assert_rows_equal(
        result_df, [("0001", False, PEAK, 4, 2, 2), ("0001", True, NIGHT, 1, 1, 1)]
    )


def test_commercial_speed_counts_segments_with_coordinates_per_service_date(run):
    result_df = run(
        "route_commercial_speed",
        stop_times=make_stop_times(
            "a", ("1", "8:00:00", "8:10:00"), ("2", "8:30:00"), ("3", "9:00:00")
        ),
        trips=[("a", "R", "S")],
        calendar_dates=[("S", 20220110), ("S", 20220111)],
        line_stops=[
            {"code": "0001", "lat": 45.0, "lon": 5.0},
            {"code": "0002", "lat": 45.1, "lon": 5.0},
        ],
    )
    assert_rows_equal(result_df, [("R", 2, 22.237915392, 1.0, 22.237915392)])


def test_stop_patterns_are_ranked_and_duplicate_trips_counted(run):
    outbound = ("1", "8:00:00"), ("2", "8:05:00")
    stop_times = (
        make_stop_times("a", *outbound[::-1])
        + make_stop_times("b", *outbound)
        + make_stop_times("c", *outbound, first=5)
    )
    stop_times += make_stop_times("d", ("1", "9:00:00"), ("2", "9:05:00"))
    result_df = run(
        "route_stop_patterns",
        stop_times=stop_times,
        trips=[(trip, "R", "S") for trip in "abcd"],
    )
    assert_rows_equal(
        result_df,
        [("R", 1, "0001>0002", 2, 3, 1, "b"), ("R", 2, "0002>0001", 2, 1, 0, "a")],
    )


def test_timetable_violations_are_reported_for_each_rule(run):
    stop_times = make_stop_times(
        "a",
        ("1", "8:00:00", "7:59:00"),
        ("1", "8h05"),
        ("1", "7:58:00"),
        ("9", "8:10:00", None),
    )
    result_df = run(
        "timetable_violations",
        stop_times=stop_times + make_stop_times("b", ("1", "8:00:00")),
        trips=[("a", "R", "S")],
        line_stops=[{"code": "0001"}],
    )
    violations = [
        (1, "leaves_before_arrival"),
        (2, "malformed_time"),
        (3, "goes_back"),
        (4, "untimed_end"),
        (4, "unknown_stop"),
    ]
    assert_rows_equal(
        result_df.drop("stop_id"),
        [
            *(("a", *violation) for violation in violations),
            ("b", 1, "unknown_trip"),
            ("b", 1, "single_call"),
        ],
    )


POLLS = [
    (1, "SEM:A", timestamp_at(5), 200, "[]"),
    (2, "SEM:A", timestamp_at(35), 503, "[]"),
    (2, "SEM:A", timestamp_at(35), 503, "[]"),
    (3, "SEM:A", timestamp_at(95), 200, "[]"),
    (4, "SEM:A", timestamp_at(125), 200, '[],"total":1'),
    (5, "SEM:A", timestamp_at(126), 200, '[],"closed":true} junk'),
]


def test_poll_coverage_includes_unpolled_clusters(run):
    clusters = [{"code": code} for code in ("SEM:A", "SEM:B", "C38:A")]
    result_df = run("poll_coverage", realtime_responses=POLLS, line_clusters=clusters)
    assert_rows_equal(
        result_df, [("SEM:A", 5, 2, timestamp_at(95)), ("SEM:B", 0, 0, None)]
    )


def test_headway_regularity_detects_bunching_from_late_vehicle(run):
    log = [
        make_observation(1000, 0),
        make_observation(1600, 400),
        make_observation(2200, 0),
        make_observation(9000, 0),
    ]
    assert_rows_equal(
        run("headway_regularity", realtime_log=log), [("N:1", "S", 2, 600.0, 400.0, 1)]
    )


def test_delay_gained_between_two_stops(run):
    log = [
        make_observation(scheduled, delay, stop_id=stop, trip_id=str(gain))
        for gain in (-30, 60, 300)
        for scheduled, stop, delay in ((100, "A", 10), (200, "B", 10 + gain))
    ]
    assert_rows_equal(
        run("segment_delay_gain", realtime_log=log),
        [("N:1", "A", "B", 3, 110.0, 60.0, 1)],
    )


def test_forecast_error_is_measured_against_latest_observation(run):
    # The vehicle arrives at minute 122.
    log = [
        make_observation(7200, delay, poll_minute)
        for poll_minute, delay in ((0, 0), (10, 180), (100, 100), (120, 120))
    ]
    assert_rows_equal(
        run("forecast_error_by_horizon", realtime_log=log),
        [("N:1", 90, 2, -30.0, 90.0, 1), ("N:1", 20, 1, -20.0, 20.0, 1)],
    )


def test_load_is_cumulative_boardings_minus_alightings(run):
    od_matrix = [
        [OD_MATRIX_HEADER, "A", "B", "C", "Montées", "Descentes", "Charge"],
        ["A", "9", "2", "3"],
        ["B", "7", None, "4"],
        ["C", "1", "n.c."],
    ]
    assert_rows_equal(
        run(
            "survey_load_profile", survey_sheet_rows=workbook({"MD-S1": od_matrix})
        ).drop("path", "sheet"),
        [
            (1, "A", 5.0, 0.0, 5.0, False),
            (2, "B", 4.0, 2.0, 7.0, True),
            (3, "C", 0.0, 7.0, 0.0, False),
        ],
    )


def test_margin_check_tolerates_only_rounding_differences(run):
    od_matrix = [
        [OD_MATRIX_HEADER, "X", "Y", "Total"],
        ["A", "1", "1.5", "3"],
        ["B", "1", "2,5", "3.5"],
        ["C", "1"],
        ["Total", "9"],
    ]
    result_df = run(
        "survey_margin_check", survey_sheet_rows=workbook({"MD": od_matrix})
    )
    assert_rows_equal(
        result_df.drop("path", "sheet"), [(8, "B", 1.0, 3.5), (9, "C", 1.0, None)]
    )


def test_demand_is_compared_with_average_weekday_capacity(run):
    result_df = run(
        "demand_versus_capacity",
        survey_sheet_rows=BANDED_DEMAND,
        transit_lines=[
            {"id": "N:1", "gtfsid": "N:1", "shortname": "1", "type": "TRAM"}
        ],
        stop_times=[
            *make_stop_times("a", ("1", "7:00:00")),
            *make_stop_times("b", ("1", "8:00:00")),
        ],
        trips=[("a", "1", "S"), ("b", "1", "M")],
        calendar_dates=[
            ("S", 20220108),
            ("S", 20220110),
            ("S", 20220111),
            ("M", 20220110),
        ],
    )
    assert_rows_equal(
        result_df,
        [("1", PEAK, 90.0, 1.5, 200, 0.3), ("1", EVENING, 90.0, 0.0, 200, None)],
    )


def test_passenger_delay_hours_include_outliers_and_unobserved_bands(run):
    result_df = run(
        "passenger_delay_hours",
        survey_sheet_rows=BANDED_DEMAND,
        transit_lines=[{"id": "N:1", "shortname": "1"}],
        realtime_log=[
            make_observation(7 * 3600, -50),
            make_observation(8 * 3600, 8000),
        ],
    )
    assert_rows_equal(
        result_df,
        [
            ("1", PEAK, 90.0, 2, 1, 4000.0, 100.0),
            ("1", EVENING, 90.0, 0, 0, None, None),
        ],
    )


def test_stop_changes_ignore_lines_whose_request_failed(run):
    old_stops = [
        {"id": stop, "name": "N", "lat": 1.0, "line_id": line}
        for stop in "abcd"
        for line in ("L", "failed")
    ]
    new_stops = [
        {"id": "a", "name": "N", "lat": 1},
        {"id": "b", "name": "M", "lat": 1},
        {"id": "c", "name": "N"},
        {"id": "e"},
    ]
    responses = [
        (1, "stops", "L", timestamp_at(0), 200, json.dumps(new_stops)),
        (2, "stops", "failed", timestamp_at(0), 500, "[]"),
    ]
    assert_rows_equal(
        run(
            "network_stop_changes", line_stops=old_stops, network_responses=responses
        ).drop("line_id"),
        [
            ("b", "changed", True, False),
            ("c", "changed", False, True),
            ("d", "removed", None, None),
            ("e", "added", None, None),
        ],
    )


def test_line_schedules_preserve_json_number_literals(run):
    valid_body = f'{{"a": 1e400, "b": [-{"9" * 50}, 0.10], "c": "7 \\" 8", "2": null}}'
    bodies = [valid_body, "[01]", "{1: 2}", "[1.]", "[-]"]
    responses = [
        (i, "schedules", str(i), timestamp_at(0), 200, body)
        for i, body in enumerate(bodies)
    ]
    assert_rows_equal(
        run("extract_line_schedules", network_responses=responses).drop("line_id"),
        [
            ("a", "number", None, "1e400"),
            ("b", "array", 2, f"[-{'9' * 50},0.10]"),
            ("c", "string", None, '"7 \\" 8"'),
            ("2", "null", None, "null"),
        ],
    )


def test_missing_stop_times_are_interpolated_by_distance_with_sequence_fallback(run):
    stops = [
        ("1", None),
        ("1", "0:01:00", "0:02:00"),
        ("2", "soon"),
        ("3", None, "0:06:00"),
        ("9", None),
        ("1", "0:07:00"),
    ]
    stop_locations = [
        {"code": f"000{code}", "lat": lat, "lon": 0.0}
        for code, lat in ((1, 0.0), (2, 0.25), (3, 1.0))
    ]
    result_df = run(
        "fill_untimed_calls",
        stop_times=make_stop_times("a", *stops) * 2,
        line_stops=stop_locations,
    )
    assert_rows_equal(
        result_df.drop("trip_id", "stop_id"),
        [
            (1, None, None, "unknown"),
            (2, 60.0, 120.0, "given"),
            (3, 180.0, 180.0, "by_distance"),
            (4, 360.0, 360.0, "copied"),
            (5, 390.0, 390.0, "by_order"),
            (6, 420.0, 420.0, "given"),
        ],
    )


def test_connection_is_missed_when_transfer_time_is_under_two_minutes(run):
    connecting_trips = [(1119, 0), (1120, 99), (1220, 0), (1600, -900), (1601, -900)]
    log = [
        make_observation(1000, 100),
        make_observation(1150, -5000),
        *(make_observation(*trip, line="2") for trip in connecting_trips),
    ]
    assert_rows_equal(
        run("missed_connections", realtime_log=log), [("C", "N:1", 2, 1, 5, 2, 0.4)]
    )


def test_trip_is_cancelled_only_if_latest_poll_reports_cancellation(run):
    log = [
        make_observation(10, 5, 0, trip_id="N:back", realtime_state="CANCELED"),
        make_observation(20, 90, 30, trip_id="N:back"),
        make_observation(30, 7, 30, trip_id="N:back"),
        make_observation(10, 3, 30, trip_id="N:off", realtime_state="CANCELED"),
        make_observation(10, 0, trip_id="silent", realtime=False),
    ]
    trip_ids = ["back", "off", "silent", "never"]
    result_df = run(
        "fact_service_performance",
        realtime_log=log,
        stop_times=[
            row for trip in trip_ids for row in make_stop_times(trip, ("1", "8:00:00"))
        ],
        trips=[(trip, "1", "S") for trip in trip_ids],
        calendar_dates=MONDAY_SERVICE_DATES,
        transit_lines=[("N:1", "N:1", "1")],
        line_stops=[{"id": "N:0001", "code": "0001", "city": "Town"}],
        cities=[("01", "Town")],
    )
    assert_rows_equal(
        result_df.filter("service_date_id = 20220110").drop(
            "service_date_id", "line_id"
        ),
        [
            ("back", "tracked", 3, 5, 7, 90),
            ("off", "cancelled", 1, 3, 3, 3),
            ("silent", "untracked", 0, None, None, None),
            ("never", "unseen", 0, None, None, None),
        ],
    )

"""Test the warehouse models against hand-computed cases, including unusual business rules."""

import json
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql.functions import dayofmonth

from ridelake.lookups import SheetLayout
from ridelake.models import (
    calendar,
    extracts,
    network,
    ridership,
    services,
    sheets,
    timetable,
)
from ridelake.plans import timetable as timetable_jobs
from ridelake.plans import warehouse
from tests.support import assert_rows_equal, collect_rows, table, write_tables

NOON = datetime(2022, 1, 10, 12, tzinfo=timezone.utc)
OD_MATRIX_HEADER = "Matrice montée / descente"
STOP_TIMES = [
    ("1", "7", "07:59:00", "08:00:00", 1),
    ("1", "8", "08:59:00", "08:59:30", 2),
    ("1", "12345", "09:01:00", "09:01:00", 3),
    ("2", "7", "23:58:00", "23:58:00", 1),
    ("2", "8", "24:03:00", "24:03:00", 5),
    ("3", "7", "10:00:00", "10:00:30", 1),
]


@pytest.mark.parametrize(
    ("unit", "first_trip", "overnight"),
    [
        (
            "hhmmss",
            [
                (4100, None, None, 10100),
                (30, 5900, 10000, 10100),
                (0, 4170, 14200, 10100),
            ],
            4500,
        ),
        (
            "seconds",
            [(60, None, None, 3660), (30, 3540, 3600, 3660), (0, 90, 3720, 3660)],
            300,
        ),
    ],
)
def test_call_timings(spark, unit, first_trip, overnight):
    timings_df = timetable.compute_call_timings(
        table(spark, "stop_times", *STOP_TIMES), unit
    )
    other_trips = [
        (0, None, None, overnight),
        (0, overnight, overnight, overnight),
        (30, None, None, -30),
    ]
    assert_rows_equal(
        timings_df.select(timings_df.columns[-4:]), first_trip + other_trips
    )


def test_timings_and_trip_summary_share_one_shuffle(spark, capsys):
    summary_df = services.fact_trips(
        timetable.compute_call_timings(table(spark, "stop_times", *STOP_TIMES))
    )
    summary_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows_equal(
        summary_df.filter("trip_id != '2'"),
        [
            ("1", "0007", "1234", "08:00:00", "09:01:00", 3, 4130, 10100, 5035.0),
            ("3", "0007", "0007", "10:00:30", "10:00:00", 1, 30, -30, None),
        ],
    )


def test_every_trip_is_in_fact_table_or_dropped_trips_audit(spark, tmp_path):
    route_by_trip = {"kept": "A", "no_calls": "A", "unknown_line": "B"}
    last_stop_by_trip = {
        "no_trip": "2",
        "unknown_stop": "9",
        "stop_not_in_dimension": "3",
    }
    trip_ids = [*route_by_trip, *last_stop_by_trip, "no_first_call", "no_date"]
    data_dir = write_tables(
        tmp_path,
        transit_lines=[
            ("SEM:A", "SEM:A", "A"),
            ("C38:A", "C38:A", "A"),
            ("SEM:B", "SEM_B", "B"),
        ],
        cities=[("01001", "Ville")],
        line_stops=[
            {
                "id": f"SEM:{code}",
                "code": code,
                "city": city,
                "line_id": line,
                "way_order": 0,
            }
            for code, city in [
                ("0001", "VILLE"),
                ("0002", "ville"),
                ("0003", "Ailleurs"),
            ]
            for line in ("SEM:A", "SEM:B")
        ],
        calendar_dates=[
            ("S", 20220107),
            ("S", 20220107),
            ("S", 20220230),
            ("no_date", 20991231),
        ],
        trips=[
            (
                trip_id,
                route_by_trip.get(trip_id, "A"),
                trip_id if trip_id == "no_date" else "S",
            )
            for trip_id in trip_ids
            if trip_id != "no_trip"
        ],
        stop_times=[
            (
                trip_id,
                stop,
                "08:00:00",
                "08:00:00",
                sequence + (trip_id == "no_first_call"),
            )
            for trip_id in trip_ids
            for sequence, stop in [(1, "1"), (2, last_stop_by_trip.get(trip_id, "2"))]
            if trip_id != "no_calls"
        ],
    )
    fact_df = warehouse.fact_services(spark, data_dir)
    assert_rows_equal(
        fact_df.select(fact_df.columns[:5]),
        [
            (20220107, "SEM:0001", "SEM:0002", line, "kept")
            for line in ("SEM:A", "C38:A")
        ],
    )
    audit_df = timetable_jobs.dropped_trips_audit(spark, data_dir)
    assert_rows_equal(
        audit_df.drop("route_id"),
        [(trip_id, trip_id) for trip_id in trip_ids if trip_id != "kept"],
    )


def test_line_dimension_defaults_and_overrides(spark):
    rows = [{"id": "SEM:A", "type": "TRAM"}, {"id": "XXX:1", "type": "tram"}, {}]
    lines_df = table(spark, "transit_lines", *rows)
    derived_columns = ["reseau_code", "reseau_name", "transport_capacity"]
    assert_rows_equal(
        network.dim_line(lines_df).select(derived_columns),
        [("SEM", "SEMITAG", 200), ("XXX", "AUTRE", 0), (None, "AUTRE", 0)],
    )
    overridden_df = network.dim_line(
        lines_df, NOON, {"tram": 150}, {"XXX": "Other town"}
    )
    assert ("XXX", "Other town", 150, datetime(2022, 1, 10, 12)) in collect_rows(
        overridden_df.select(*derived_columns, "integration_date")
    )


def test_stop_dimension_drops_unknown_cities_and_fans_out_on_duplicate_city_names(
    spark,
):
    city_by_stop = {
        "N:1": "Ville",
        "N:2": "Ville",
        "N:3": "Ville ",
        "N:4": "Double",
        "5": "Ville",
    }
    hierarchy_df = network.build_stop_hierarchy(
        table(
            spark,
            "line_stops",
            *[{"id": stop, "city": city} for stop, city in city_by_stop.items()] * 2,
        ),
        table(spark, "stops", ("1", 1), ("2", 0), ("4", 2), ("5", 1)),
        table(spark, "line_clusters"),
        table(
            spark,
            "cities",
            ("01", "VILLE"),
            (None, "Ville"),
            ("02", "Double"),
            ("03", "double"),
        ),
    )
    assert_rows_equal(
        hierarchy_df.select("stop_id", "pmr_access", "city_code"),
        [
            ("N:1", "OUI", "01"),
            ("N:2", "NON", "01"),
            ("N:4", "INCONNU", "02"),
            ("N:4", "INCONNU", "03"),
            ("5", "INCONNU", "01"),
        ],
    )


def test_calendar_matches_standard_library_for_all_dates(spark):
    rows = calendar.dim_calendar(spark).toArrow().to_pylist()
    assert [row["date_actual"] for row in rows] == [
        date(1970, 1, 1) + timedelta(n) for n in range(29220)
    ]
    for epoch_day, row in enumerate(rows):
        day = row["date_actual"]
        assert (row["year_actual"], row["week_of_year"], row["day_of_week"]) == tuple(
            day.isocalendar()
        )
        assert (str(row["id"]), row["week_of_year_iso"]) == (
            f"{day:%Y%m%d}",
            f"{day:%G-W%V-%u}",
        )
        assert (row["epoch"], row["weekend_indr"]) == (
            epoch_day * 86400,
            day.weekday() > 4,
        )
        for period in ("week", "month", "quarter", "year"):
            assert row[f"first_day_of_{period}"] <= day <= row[f"last_day_of_{period}"]

    suffixes = [rows[day - 1]["day_suffix"] for day in (1, 2, 3, 11, 12, 22, 31)]
    assert suffixes == ["1st", "2nd", "3rd", "11th", "12th", "22nd", "31st"]
    new_year = next(row for row in rows if row["id"] == 20210101)
    assert (new_year["day_name"], new_year["month_name"]) == ("Friday   ", "January  ")
    assert (new_year["year_actual"], new_year["first_day_of_year"]) == (
        2020,
        date(2021, 1, 1),
    )


def workbook(spark, listed_sheets, **sheet_grids):
    """Build a workbook from cell grids that start at the header row. ``_`` in a sheet name becomes ``-``."""
    rows = [
        ("SOMMAIRE", row_index, [name, "description"])
        for row_index, name in enumerate(listed_sheets)
    ]
    for name, grid in sheet_grids.items():
        header_row = 6 if name.split("_")[0] == "MD" else 4
        rows += [
            (name.replace("_", "-"), row_index, cells)
            for row_index, cells in enumerate(grid, header_row)
        ]
    return sheets.Workbooks(
        table(
            spark, "survey_sheet_rows", *(("books/C1.2019.xls", *row) for row in rows)
        )
    )


def test_each_layout_is_unpivoted(spark):
    workbooks = workbook(
        spark,
        ["MD", "MD-S1-MOTIFOD1", "MLIG-S2", "MLIG-S2", "MMOD-PPM"],
        MD=[
            [OD_MATRIX_HEADER, "A", "B", None, "Total"],
            ["A", "9", "2.5", "7", "11.5"],
            ["B"],
            ["Total", "9"],
        ],
        MD_S1_MOTIFOD1=[
            ["Charge", OD_MATRIX_HEADER, "Total", "Montées", "Descentes"],
            ["5", "A", "n.c."],
        ],
        MD_S2=[[OD_MATRIX_HEADER, "B", "Montées", "Descentes", "Charge"], ["A", "1"]],
        MLIG_S2=[["Montée par ligne aval", "A", "Total général"], ["A", "4", "4"]],
        MMOD_PPM=[["Montée par mode amont", "Vélo", "Total général"], ["A", "3", "3"]],
    )
    flows_df = ridership.origin_destination(workbooks)
    by_mode_df = ridership.by_connecting_mode(workbooks)
    flow_with_purpose = ("A", "Total", None, "S1", "ALL", "Domicile --> Travail", "C1")
    overall = ("ALL", "ALL", "ALL", "C1")
    assert_rows_equal(
        flows_df,
        [("A", "B", 2.5, *overall), ("B", "A", 0.0, *overall), flow_with_purpose],
    )
    assert_rows_equal(ridership.fact_stop_flow(flows_df), [flow_with_purpose])
    assert_rows_equal(
        ridership.by_connecting_line(workbooks),
        [("A", "A", 4.0, "up", "S2", "ALL", "ALL", "C1")] * 2,
    )
    assert_rows_equal(
        by_mode_df, [("A", "Vélo", 3.0, "down", "ALL", "06H45-08H45", "ALL", "C1")]
    )
    assert (
        ridership.by_connecting_mode(workbooks, boardings_are_up=True).first().up_down
        == "up"
    )
    assert_rows_equal(
        ridership.dim_time(by_mode_df),
        [(1, "06H45-08H45", "06:45:00", "08:45:00", "MATIN")],
    )


def test_catalog_parses_sheet_names_and_reports_errors(spark):
    expected = [
        ("MD-PPM-S1", "ALL", "06H45-08H45", "ALL", "ok"),
        ("MD-S1-PPM-MOTIFOD1", "S1", "ALL", "ALL", "no_margin"),
        ("MD-PPM-PPS", "ALL", "15H30-18H30", "ALL", "blank_label"),
        ("MD-MOTIFOD8-x", "ALL", "ALL", "Autres Motifs", "no_header"),
        ("DLIG", "ALL", "ALL", "ALL", "no_label_column"),
        ("MDX-S2", "S2", "ALL", "ALL", "skipped"),
        ("SOMMAIRE", "ALL", "ALL", "ALL", "skipped"),
    ]
    workbooks = workbook(
        spark,
        [None, *(row[0] for row in expected)],
        MD_PPM_S1=[[OD_MATRIX_HEADER, "Total"]],
        MD_S1_PPM_MOTIFOD1=[[OD_MATRIX_HEADER, "Montées", "Descentes", None]],
        MD_PPM_PPS=[[OD_MATRIX_HEADER, "A", "Total"], ["B", "1"], []],
        DLIG=[["Montée par ligne amont", "Total général"]],
    )
    assert_rows_equal(
        workbooks.catalog().select("sheet", *sheets.BREAKDOWN_LEVELS, "status"),
        expected,
    )
    assert ridership.origin_destination(workbooks).isEmpty()


def test_workbooks_support_custom_layouts_and_codes(spark):
    workbooks = sheets.Workbooks(
        workbook(
            spark, ["MD-north-am"], MD_north_am=[["From", "B", "Sum"], ["A", "2", "2"]]
        ).rows,
        layouts={"MD": SheetLayout(6, ("From",), ("Sum",))},
        directions=["north", "south"],
        bands={"am": "06H00-12H00"},
    )
    assert_rows_equal(
        ridership.origin_destination(workbooks),
        [("A", "B", 2.0, "north", "06H00-12H00", "ALL", "C1")],
    )


def crawl(spark, endpoint, **bodies):
    rows = [
        (i, endpoint, key, NOON, 200, json.dumps(body))
        for i, (key, body) in enumerate(bodies.items())
    ]
    return table(spark, "network_responses", *rows)


def test_failed_latest_attempt_supersedes_earlier_response(spark):
    responses_df = table(
        spark,
        "network_responses",
        (1, "lines", "page-1", NOON, 200, '[{"id": "outdated"}]'),
        (2, "lines", "page-1", NOON, 503, "[]"),
        (
            3,
            "lines",
            "page-2",
            NOON + timedelta(seconds=1),
            200,
            '[{"gtfsId": "new"}, {}]',
        ),
        (4, "lines", "page-2", NOON, 200, '[{"id": "outdated"}]'),
    )
    assert_rows_equal(
        extracts.lines(responses_df).select("id", "gtfsid"),
        [(None, "new"), (None, None)],
    )


def test_ragged_and_empty_occupancy(spark):
    directions = {"short": [0.5, None], "long": [1, 2, 3, 4], "none": None}
    responses_df = crawl(
        spark,
        "occupancy",
        ragged={
            "timeSlots": ["a", "b", "b"],
            "occupancy": {"routeDirection": directions},
        },
        unslotted={"occupancy": {"routeDirection": directions}},
        empty={"timeSlots": ["a"], "occupancy": {}},
        listed={"timeSlots": ["a"], "occupancy": []},
        array=[],
    )
    expected_short = [("a", 0.5, "short"), ("b", None, "short")]
    expected_long = [("a", 1.0, "long"), ("b", 2.0, "long"), ("b", 3.0, "long")]
    assert_rows_equal(
        extracts.stop_occupancy(responses_df).drop("stop_id"),
        expected_short + expected_long,
    )
    empty_outcomes = [(key, True, 0) for key in ("unslotted", "empty", "listed")]
    assert_rows_equal(
        extracts.get_request_outcomes(responses_df).drop("endpoint"),
        [("ragged", True, 5), ("array", False, 0), *empty_outcomes],
    )


def test_parse_line_schedules_handles_all_json_types(spark):
    bodies = {
        "a": {"x": {"y": None}, "": None},
        "b": [[1, 2], "1", -1.5, False, None],
        "c": 3,
    }
    responses_df = crawl(spark, "schedules", **bodies)
    assert_rows_equal(
        extracts.parse_line_schedules(responses_df),
        [
            ("a", "x", "object", 1, '{"y":null}'),
            ("a", "", "null", None, "null"),
            ("b", "0", "array", 2, "[1,2]"),
            ("b", "1", "string", None, '"1"'),
            ("b", "2", "number", None, "-1.5"),
            ("b", "3", "boolean", None, "false"),
            ("b", "4", "null", None, "null"),
        ],
    )


def test_dates_with_the_same_services_share_a_typical_date(spark):
    days_by_service = {"A": [1, 2, 3, 4], "B": [2, 4, 5], "elsewhere": [3]}
    calendar_rows = [
        (service, 20220100 + day)
        for service, days in days_by_service.items()
        for day in days
    ]
    dates_df = timetable.service_dates(table(spark, "calendar_dates", *calendar_rows))
    trips_df = table(spark, "trips", ("1", "R", "A"), ("2", "R", "A"), ("3", "R", "B"))
    active_services_df, date_mapping_df = timetable.group_dates_by_service_pattern(
        trips_df, dates_df, ["route_id"]
    )
    typical_day = dayofmonth("typical_date")
    assert_rows_equal(
        active_services_df.select(typical_day, "service_id"),
        [(1, "A"), (2, "A"), (2, "B"), (5, "B")],
    )
    day_mapping_df = date_mapping_df.select(typical_day, dayofmonth("service_date"))
    assert_rows_equal(day_mapping_df, [(1, 1), (1, 3), (2, 2), (2, 4), (5, 5)])

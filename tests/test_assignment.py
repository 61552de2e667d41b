"""Tests for chaining rides into journeys and assigning passengers to vehicles."""

import math
from datetime import date

import pandas as pd
import pytest
from ridelake.plans.ridership import passenger_journey_assignment
from ridelake.workspace import Scratch
from tests.support import assert_rows_equal, run_named_query, write_tables

OD_MATRIX_HEADER = "Matrice montée / descente"
MONDAY, TUESDAY, WEDNESDAY = (date(2022, 1, day) for day in (10, 11, 12))

# Lines A, B and C connect end to end. L is a loop that serves Hall twice, and H is the reverse of G.
ROUTE_STOPS = {
    "A": ["Airport", "Market"],
    "B": ["Market", "Stadium"],
    "C": ["Stadium", "University"],
    "L": ["Hall", "Orchard", "Hall", "Quayside"],
    "G": ["Westgate", "Cemetery"],
    "H": ["Cemetery", "Westgate"],
}
TRIP_TIMES = {
    "A1": ["07:00", "07:10"],
    "B1": ["07:11", "07:20"],
    "B2": ["07:15", "07:24"],
    "C1": ["10:30", "10:40"],
    "L1": ["07:00", "07:05", "07:10", "07:15"],
    "G1": ["07:00", "07:05"],
    "H1": ["07:10", "07:15"],
}
SHEETS = {
    ("A", "MD-PPM", 6): [
        [OD_MATRIX_HEADER, "Markett", "Nowhere at all", "Total"],
        ["airport", "10", "3"],
    ],
    ("A", "MD-PPS", 6): [[OD_MATRIX_HEADER, "Market", "Total"], ["Airport", "5"]],
    ("A", "DLIG", 4): [
        ["Descente par ligne aval", "B", "Total général"],
        ["Market", "5"],
    ],
    ("B", "MLIG", 4): [
        ["Montée par ligne amont", "A", "Total général"],
        ["Market", "7"],
    ],
    ("B", "MD-PPM", 6): [[OD_MATRIX_HEADER, "Stadium", "Total"], ["Market", "12"]],
    ("C", "MLIG", 4): [
        ["Montée par ligne amont", "B", "Total général"],
        ["Stadium", "12"],
    ],
    ("C", "MD-PPM", 6): [[OD_MATRIX_HEADER, "University", "Total"], ["Stadium", "12"]],
    ("L", "MD-PPM", 6): [
        [OD_MATRIX_HEADER, "Orchard", "Quayside", "Total"],
        ["Hall", "1", "2"],
    ],
    ("G", "MD-PPM", 6): [[OD_MATRIX_HEADER, "Cemetery", "Total"], ["Westgate", "9"]],
    ("G", "DLIG", 4): [
        ["Descente par ligne aval", "H", "Total général"],
        ["Cemetery", "9"],
    ],
    ("H", "MD-PPM", 6): [[OD_MATRIX_HEADER, "Westgate", "Total"], ["Cemetery", "9"]],
}


def read_assignment_output(output_dir, table_name):
    return pd.read_parquet(output_dir / "assignment" / f"{table_name}.parquet")


def summarize_journeys(journeys, *columns):
    lines = ["".join(ride["line"] for ride in rides) for rides in journeys.rides]
    return zip(lines, *(journeys[column].tolist() for column in columns))


@pytest.fixture(scope="module")
def town(spark, tmp_path_factory):
    """Run assignment on the test network and return the output directory. Trip B2 does not run on Wednesday."""
    output_dir = tmp_path_factory.mktemp("town")
    data_dir = write_tables(
        output_dir / "data",
        transit_lines=[(line, line, line) for line in ROUTE_STOPS],
        line_clusters=[
            {"line_id": line, "code": stop, "name": stop}
            for line in ROUTE_STOPS
            for stop in ROUTE_STOPS[line]
        ],
        line_stops=[
            {"code": stop[:4], "cluster": stop}
            for line in ROUTE_STOPS
            for stop in ROUTE_STOPS[line]
        ],
        trips=[
            (trip, trip[0], "some" if trip == "B2" else "all") for trip in TRIP_TIMES
        ],
        calendar_dates=[
            *(("all", 20220100 + day) for day in (8, 10, 11, 12)),
            ("some", 20220110),
            ("some", 20220111),
        ],
        stop_times=[
            (
                trip,
                ROUTE_STOPS[trip[0]][i],
                f"{time}:00" if i else None,
                None if i else f"{time}:00",
                i,
            )
            for trip in TRIP_TIMES
            for i, time in enumerate(TRIP_TIMES[trip])
        ],
        survey_sheet_rows=[
            *(
                (f"{line}.xls", "SOMMAIRE", row_index, [sheet])
                for row_index, (line, sheet, _) in enumerate(SHEETS)
            ),
            *(
                (f"{line}.xls", sheet, row_index, cells)
                for (line, sheet, start_row), sheet_rows in SHEETS.items()
                for row_index, cells in enumerate(sheet_rows, start_row)
            ),
        ],
    )
    passenger_journey_assignment(spark, data_dir, str(output_dir))
    return output_dir


def test_journeys_allow_multiple_transfers_without_backtracking(town):
    # Six passengers transfer at Market, two thirds of them in the morning. All passengers transfer at Stadium.
    assert_rows_equal(
        summarize_journeys(
            read_assignment_output(town, "journeys"),
            "origin",
            "destination",
            "passengers",
        ),
        [
            ("ABC", "Airport", "University", 4.0),
            ("BC", "Market", "University", 8.0),
            ("A", "Airport", "Market", 6.0),
            ("A", "Airport", "Market", 5.0),
            ("L", "Hall", "Orchard", 1.0),
            ("L", "Hall", "Quayside", 2.0),
            ("G", "Westgate", "Cemetery", 9.0),
            ("H", "Cemetery", "Westgate", 9.0),
        ],
    )


def test_transfers_board_next_vehicle_regardless_of_wait_time(town):
    loads = read_assignment_output(town, "vehicle_loads").query(
        "stop_sequence == 0 and line < 'D'"
    )
    for day in (MONDAY, TUESDAY):
        first_stop_loads = loads[loads.service_date == day].set_index("trip_id")
        assert first_stop_loads.transfer_boardings.to_dict() == pytest.approx(
            {"A1": 0, "B1": 0, "B2": 4, "C1": 12}
        )
        assert first_stop_loads.on_board[["A1", "C1"]].tolist() == pytest.approx(
            [10, 12]
        )
        assert first_stop_loads.on_board["B1"] == pytest.approx(
            8 / (1 + math.exp(240 / 900)), abs=0.1
        )


def test_loop_route_boards_at_last_origin_visit_before_destination(town):
    loop_loads = (
        read_assignment_output(town, "vehicle_loads")
        .query("line == 'L'")
        .sort_values(["service_date", "stop_sequence"])
    )
    assert sorted(set(loop_loads.service_date)) == [MONDAY, TUESDAY, WEDNESDAY]
    assert loop_loads.on_board.tolist() == [1, 0, 2, 0] * 3


def test_reports_unserved_passengers_per_service_date(town):
    unserved_every_day = [("A", "no_service", 5.0), ("A", "unmatched_name", 3.0)]
    assert_rows_equal(
        summarize_journeys(
            read_assignment_output(town, "unserved"),
            "reason",
            "passengers",
            "service_date",
        ),
        [
            ("ABC", "no_service", 4.0, WEDNESDAY),
            *(
                (*row, day)
                for row in unserved_every_day
                for day in (MONDAY, TUESDAY, WEDNESDAY)
            ),
        ],
    )


def test_daily_passenger_totals_reconcile_with_survey_counts(
    spark, rough_dir, tmp_path
):
    loads = passenger_journey_assignment(spark, rough_dir, str(tmp_path)).toPandas()
    journeys = read_assignment_output(tmp_path, "journeys")
    unserved = read_assignment_output(tmp_path, "unserved")
    flows = pd.DataFrame(run_named_query("survey_od", rough_dir))
    time_band_filter = "line_direction == 'ALL' and goal == 'ALL' and timelaps != 'ALL' and passengers_count > 0"

    daily_boardings = loads.groupby("service_date").boardings.sum()
    daily_unserved_rides = (
        (unserved.passengers * unserved.rides.map(len))
        .groupby(unserved.service_date)
        .sum()
    )
    assert len(daily_boardings) >= 30 and daily_boardings.max() > 0
    assert daily_boardings.add(
        daily_unserved_rides, fill_value=0
    ).to_numpy() == pytest.approx(flows.query(time_band_filter).passengers_count.sum())
    assert (journeys.origin != journeys.destination).all()
    terminus_loads = (
        loads.sort_values("stop_sequence")
        .groupby(["service_date", "trip_id"])
        .on_board.last()
    )
    assert terminus_loads.max() == pytest.approx(0, abs=1e-6)

"""Test column expressions against hand-computed values."""

from datetime import date, datetime, timezone

import pytest
from pyspark.sql.functions import col, inline, lit

from ridelake.functions import clocks, dates, geo, ids, values
from ridelake.functions.payloads import parse_json_strict
from tests.support import collect_rows


def assert_function_outputs(spark, function, cases, data_type="string"):
    input_df = spark.createDataFrame(
        [(value,) for value in cases], f"value {data_type}"
    )
    results = [
        result for (result,) in collect_rows(input_df.select(function(col("value"))))
    ]
    assert dict(zip(cases, results)) == cases


def test_clock_number_accepts_times_past_midnight_and_unpadded_hours(spark):
    malformed = [
        "",
        "8h15",
        "07:30",
        "107:30:00",
        "07:30:00\n",
        " 7:30:00",
        "٠٧:٣٠:٠٠",
        None,
    ]
    cases = {
        "24:03:00": 86580,
        "9:50:00": 35400,
        "99:99:99": 362439,
        **dict.fromkeys(malformed),
    }
    assert_function_outputs(spark, clocks.clock_number, cases)
    assert_function_outputs(
        spark, lambda text: clocks.clock_number(text, "hhmmss"), {"7:59:01": 75901}
    )
    with pytest.raises(ValueError, match="minutes"):
        clocks.clock_number(lit("07:00:00"), "minutes")


def test_time_bands_are_start_inclusive_and_wrap_at_midnight(spark):
    night = "21H00-02H00"
    dawn = "02H00-06H45"
    peak = "06H45-08H45"
    cases = {0: night, 7199: night, 7200: dawn, 24299: dawn, 24300: peak, 75600: night}
    assert_function_outputs(
        spark,
        clocks.time_band,
        {**cases, 86400 + 7200: dawn, -1: night, None: None},
        "int",
    )


def test_day_part_assigns_boundary_times_to_earlier_period(spark):
    cases = {
        "06:45:00": "NUIT",
        "11:30:00": "MATIN",
        "13:30:00": "MIDI",
        "21:30:00": "SOIR",
    }
    assert_function_outputs(spark, clocks.day_part, cases)


def test_date_from_key_accepts_only_valid_yyyymmdd_keys(spark):
    invalid = dict.fromkeys(
        [0, 202201, 2022011, 20220230, 20221301, 120220101, -20220101]
    )
    assert_function_outputs(
        spark, dates.date_from_key, {20240229: date(2024, 2, 29), **invalid}, "int"
    )


def test_floor_time_rounds_down_before_and_after_epoch(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 999999, timezone.utc): datetime(
            1969, 12, 31, 23, 30
        ),
        datetime(2022, 1, 10, 8, 29, 59, 999999, timezone.utc): datetime(
            2022, 1, 10, 8, 0
        ),
    }
    assert_function_outputs(
        spark, lambda timestamp: dates.floor_time(timestamp, 1800), cases, "timestamp"
    )


@pytest.mark.parametrize(
    ("function", "cases"),
    [
        (ids.stop_code, {"7": "0007", "12345": "1234", "": "0000"}),
        (ids.network_code, {"SEM:A": "SEM", "X": "X", None: None}),
        (ids.local_code, {"SEM:12:3": "12", "plain": "", None: None}),
        (ids.without_network, {"SEM:12:3": "12:3", "plain": "plain", "SEM:": ""}),
        (
            ids.line_of_pattern,
            {"SEM:C1:0:01": "SEM:C1", "SEM:C1": "SEM:C1", "C1": "C1"},
        ),
        (ids.file_stem, {"books/v2.1/03.2019.xls": "03", "C1": "C1", "books/.xls": ""}),
        (
            values.to_boolean,
            {" True ": True, "y": True, "0": False, "NO": False, "?": None},
        ),
        (
            values.to_number,
            {"-2.50": -2.5, "2,5": None, "1e3": None, ".5": None, "3\n": None},
        ),
        (values.plain_name, {" Noÿ-l'Étang ": "NOY-L'ETANG"}),
    ],
)
def test_string_parsing(spark, function, cases):
    assert_function_outputs(spark, function, cases)


def test_lookup_handles_quotes_and_backslashes(spark):
    mapping = {"l'a": "d'or", "a\\b": "c\\'d"}
    assert_function_outputs(
        spark,
        lambda key: values.lookup(key, mapping, "?"),
        {**mapping, "x": "?", None: "?"},
    )


def test_zip_shortest_truncates_to_shorter_array(spark):
    arrays_df = spark.createDataFrame(
        [([1, 2, 3], [4, None]), ([1], None)], "a array<int>, b array<int>"
    )
    zipped_df = arrays_df.select(inline(values.zip_shortest(col("a"), col("b"))))
    assert collect_rows(zipped_df) == [(1, 4), (2, None)]


def test_parse_json_strict_requires_single_complete_value(spark):
    # Synthetic payloads, deliberately malformed.
    malformed = [
        "",
        "[",
        '[{"a":1}',
        '[{"a":1},]',
        "[{'a':1}]",
        '{"a":1}',
        "[] x",
        "[][]",
        "[]}",
        "null",
    ]
    malformed += [
        '[{"a":1}],"total":1',
        '[{"a":1}],"closed":true} junk',
        '[],"value":[]',
        "[]}",
    ]
    cases = {"[]": [], ' [{"a":1,"b":2}]\n': [1], '[{"a":"x"},{"a":2}]': [None, 2]}
    assert_function_outputs(
        spark,
        lambda body: parse_json_strict(body, "array<struct<a: int>>")["a"],
        {**cases, **dict.fromkeys([*malformed, None])},
    )


@pytest.mark.parametrize(
    ("arguments", "expected"),
    [
        ("45, 5, 46, 6, 'K'", 135.779558),
        ("46, 6, 45, 5, 'N'", 73.266479),
        ("45, 5, 46, 6, 'k'", 84.369506),
        ("45, 5, 46, 6, NULL", 84.369506),
        ("45, 5, 46, 5, 'K'", 0),
        ("NULL, 5, 46, 5, 'K'", 0),
        ("NULL, 5, 46, 6, 'K'", None),
        ("45, 5, -45, -175, 'K'", 180 * geo.KM_PER_DEGREE),
    ],
)
def test_distance_function_in_sql(spark, arguments, expected):
    geo.register_sql_functions(spark)
    assert spark.sql(f"SELECT calculate_distance({arguments})").first()[
        0
    ] == pytest.approx(expected)


def test_haversine_does_not_special_case_equal_longitudes(spark):
    points_df = spark.sql(
        "SELECT (45D AS lat, 5D AS lon) AS a, (46D AS lat, 5D AS lon) AS b"
    )
    distance = points_df.select(geo.haversine_km(col("a"), col("b"))).first()[0]
    assert distance == pytest.approx(111.18957696)

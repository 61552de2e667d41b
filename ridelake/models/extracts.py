"""Network extracts: tables flattened from crawled API responses.

Only the latest attempt of each request is used. If it failed, the request produces no rows, even when
an earlier attempt succeeded, so stale data is not mistaken for the current state of the network.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_size,
    coalesce,
    col,
    explode,
    inline,
    json_array_length,
    json_object_keys,
    lit,
    map_entries,
    map_values,
    md5,
    posexplode,
    struct,
    substring,
    to_json,
    transform,
    when,
)

from ridelake.functions.payloads import parse_payload, quote_numbers, unquote_numbers
from ridelake.functions.values import evaluate_once, lookup, null_to_zero, zip_shortest
from ridelake.schemas import PAYLOAD_SCHEMAS
from ridelake.sources.api import REQUEST_KEYS, get_latest_attempts

# JSON type by the first character of the serialised value; any other character indicates a number.
_JSON_TYPES_BY_FIRST_CHAR = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def lines(responses: DataFrame, schema: str = PAYLOAD_SCHEMAS["lines"]) -> DataFrame:
    """Flatten the paginated line list into one row per line."""
    return _parse_records(responses, "lines", schema)


def cities(responses: DataFrame, schema: str = PAYLOAD_SCHEMAS["cities"]) -> DataFrame:
    """Flatten the paginated city list into one row per municipality."""
    return _parse_records(responses, "cities", schema)


def line_clusters(
    responses: DataFrame, schema: str = PAYLOAD_SCHEMAS["clusters"]
) -> DataFrame:
    """Return the clusters of each ``line_id``, with their zero-based position in ``way_order``."""
    return _parse_route_records(responses, "clusters", schema)


def line_stops(
    responses: DataFrame, schema: str = PAYLOAD_SCHEMAS["stops"]
) -> DataFrame:
    """Return the stops of each ``line_id``, with their zero-based position in ``way_order``."""
    return _parse_route_records(responses, "stops", schema)


def stop_occupancy(responses: DataFrame) -> DataFrame:
    """Return one row per stop, direction and time slot. Unmatched slots or occupancy values are dropped."""
    stops = _get_latest_responses(responses, "occupancy").select(
        col("request_key").alias("stop_id"),
        inline(array(parse_payload(PAYLOAD_SCHEMAS["occupancy"]))),
    )
    directions = stops.select(
        "stop_id",
        "timeSlots",
        explode("occupancy.routeDirection").alias("routeDirection", "loads"),
    )
    slots = inline(zip_shortest(col("timeSlots"), col("loads")))
    return directions.select(
        slots.alias("timeSlot", "occupancy"), "routeDirection", "stop_id"
    )


def parse_line_schedules(responses: DataFrame) -> DataFrame:
    """Return one row per top-level member of each line's timetable payload, which has no fixed schema.

    Numbers are preserved verbatim to avoid overflow or loss of precision.
    """
    object_entries = map_entries(parse_payload("map<string, variant>"))
    array_entries = transform(
        parse_payload("array<variant>"),
        lambda value, index: struct(
            index.cast("string").alias("key"), value.alias("value")
        ),
    )
    members = when(col("body").rlike(r"\A\s*\["), array_entries).otherwise(
        object_entries
    )
    value_json = col("value_json")
    return (
        _get_latest_responses(responses, "schedules")
        .withColumn("mark", md5("body"))
        .withColumn("body", quote_numbers(col("body"), col("mark")))
        .select(
            col("request_key").alias("line_id"),
            "mark",
            inline(members).alias("member", "value"),
        )
        .withColumn(
            "value_json",
            coalesce(unquote_numbers(to_json("value"), col("mark")), lit("null")),
        )
        .select(
            "line_id",
            "member",
            lookup(
                substring(value_json, 1, 1), _JSON_TYPES_BY_FIRST_CHAR, "number"
            ).alias("kind"),
            coalesce(
                json_array_length(value_json), array_size(json_object_keys(value_json))
            ).alias("child_count"),
            value_json,
        )
    )


def get_request_outcomes(responses: DataFrame) -> DataFrame:
    """Return the success flag (``ok``) and extracted ``row_count`` for each crawled response."""
    endpoint = col("endpoint")
    row_count = when(
        endpoint == "occupancy",
        evaluate_once(
            parse_payload(PAYLOAD_SCHEMAS["occupancy"]), _count_occupancy_rows
        ),
    )
    for name in ("lines", "cities", "clusters", "stops"):
        row_count = row_count.when(
            endpoint == name, array_size(parse_payload(PAYLOAD_SCHEMAS[name]))
        )
    return responses.withColumn("rows", row_count.cast("long")).select(
        *REQUEST_KEYS,
        col("rows").isNotNull().alias("ok"),
        null_to_zero("rows").alias("row_count"),
    )


def _count_occupancy_rows(stop: Column) -> Column:
    row_count = aggregate(
        map_values(stop["occupancy"]["routeDirection"]),
        lit(0),
        lambda total, loads: total
        + null_to_zero(array_size(zip_shortest(stop["timeSlots"], loads))),
    )
    return when(stop.isNotNull(), null_to_zero(row_count))


def _get_latest_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    return get_latest_attempts(responses.filter(col("endpoint") == endpoint))


def _parse_records(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    return _lowercase_column_names(
        _get_latest_responses(responses, endpoint).select(inline(parse_payload(schema)))
    )


def _parse_route_records(responses: DataFrame, endpoint: str, schema: str) -> DataFrame:
    exploded = _get_latest_responses(responses, endpoint).select(
        col("request_key").alias("line_id"),
        posexplode(parse_payload(schema)).alias("way_order", "record"),
    )
    return _lowercase_column_names(exploded.select("record.*", "line_id", "way_order"))


def _lowercase_column_names(df: DataFrame) -> DataFrame:
    return df.toDF(*(name.lower() for name in df.columns))

"""Schema definitions for the raw tables and API payloads."""

from __future__ import annotations

from collections.abc import Mapping

RAW_TABLE_SCHEMAS = {
    "transit_lines": """
        id string, gtfsid string, shortname string, longname string, color string,
        textcolor string, mode string, type string""",
    "line_stops": """
        id string, code string, name string, lat double, lon double, clustergtfsid string,
        city string, cluster string, line_id string, way_order int""",
    "line_clusters": """
        id string, code string, city string, name string, visible string, lat double, lon double,
        line_id string, way_order int""",
    "cities": "ref_insee string, commune string, surf_ha double, epci string, bassin_air string",
    "stops": "stop_code string, wheelchair_boarding int",
    "trips": "trip_id string, route_id string, service_id string, bikes_allowed int",
    "calendar_dates": "service_id string, date int",
    "stop_times": """
        trip_id string, stop_id string, arrival_time string, departure_time string,
        stop_sequence int""",
    "realtime_log": """
        call_timestamp timestamp, cluster_id string, pattern_id string, pattern_desc string,
        pattern_dir int, pattern_last_stop string, stop_id string, scheduled_arrival int,
        scheduled_departure int, realtime_arrival int, realtime_departure int, arrival_delay int,
        departure_delay int, timepoint boolean, realtime boolean, realtime_state string,
        service_day bigint, trip_id string, headsign string""",
    "realtime_responses": """
        response_id bigint, request_key string, call_timestamp timestamp, status int, body string,
        error string""",
    "network_responses": """
        response_id bigint, endpoint string, request_key string, call_timestamp timestamp,
        status int, body string, error string""",
    "survey_sheet_rows": "path string, sheet string, row_idx int, cells array<string>",
}

# Raw tables ingested from CSV: four network extracts and four timetable files.
CSV_TABLES = (
    "transit_lines",
    "line_stops",
    "line_clusters",
    "cities",
    "stops",
    "trips",
    "calendar_dates",
    "stop_times",
)

# JSON response schemas by endpoint. Field names match the API exactly.
PAYLOAD_SCHEMAS = {
    "lines": """array<struct<
        id: string, gtfsId: string, shortName: string, longName: string, color: string,
        textColor: string, mode: string, type: string>>""",
    "cities": """array<struct<
        ref_insee: string, commune: string, surf_ha: double, epci: string, bassin_air: string>>""",
    "clusters": """array<struct<
        id: string, code: string, city: string, name: string, visible: boolean, lat: double,
        lon: double>>""",
    "stops": """array<struct<
        id: string, code: string, name: string, lat: double, lon: double, clusterGtfsId: string,
        city: string, cluster: string>>""",
    "occupancy": """struct<
        timeSlots: array<string>,
        occupancy: struct<routeDirection: map<string, array<double>>>>""",
    "arrivals": """array<struct<
        pattern: struct<id: string, desc: string, dir: int, lastStop: string>,
        times: array<struct<
            stopId: string, scheduledArrival: int, scheduledDeparture: int, realtimeArrival: int,
            realtimeDeparture: int, arrivalDelay: int, departureDelay: int, timepoint: boolean,
            realtime: boolean, realtimeState: string, serviceDay: bigint, tripId: string,
            headsign: string>>>>""",
}


def get_list_payload_schema(
    endpoint: str, extra_fields: Mapping[str, str] | None = None
) -> str:
    """Return the payload schema of a list endpoint, extended with its ``extra_fields`` entry if any."""
    extra_ddl = (extra_fields or {}).get(endpoint)
    return (
        f"{PAYLOAD_SCHEMAS[endpoint].removesuffix('>>')}, {extra_ddl}>>"
        if extra_ddl
        else PAYLOAD_SCHEMAS[endpoint]
    )

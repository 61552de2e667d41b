"""Raw tables in a data directory and the derived models shared across jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ridelake.models import network, passages, ridership, services, timetable
from ridelake.models.sheets import Workbooks
from ridelake.sources.tables import read_table


def _raw_table_property(table_name: str) -> cached_property:
    return cached_property(lambda data: read_table(data.spark, data.folder, table_name))


class Dataset:
    """Lazy accessor for a data directory. Each table is loaded on first access."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.folder = data_dir

    lines = _raw_table_property("transit_lines")
    line_stops = _raw_table_property("line_stops")
    line_clusters = _raw_table_property("line_clusters")
    cities = _raw_table_property("cities")
    stops = _raw_table_property("stops")
    trips = _raw_table_property("trips")
    calendar_dates = _raw_table_property("calendar_dates")
    stop_times = _raw_table_property("stop_times")
    log = _raw_table_property("realtime_log")
    poll_responses = _raw_table_property("realtime_responses")
    crawl_responses = _raw_table_property("network_responses")

    @cached_property
    def workbooks(self) -> Workbooks:
        """The decoded ridership workbooks."""
        return Workbooks(read_table(self.spark, self.folder, "survey_sheet_rows"))

    @cached_property
    def dim_line(self) -> DataFrame:
        """The line dimension."""
        return network.dim_line(self.lines)

    @cached_property
    def dim_stop(self) -> DataFrame:
        """The stop dimension."""
        return network.build_stop_hierarchy(
            self.line_stops, self.stops, self.line_clusters, self.cities
        )

    @cached_property
    def known_stops(self) -> DataFrame:
        """The stop dimension, built from deduplicated stops and cities to avoid join fan-out.

        Intended for consumers that ignore duplicate rows.
        """
        return network.build_stop_hierarchy(
            self.line_stops,
            self.stops.distinct(),
            self.line_clusters,
            self.cities.distinct(),
        )

    @cached_property
    def service_dates(self) -> DataFrame:
        """The dates on which each service runs."""
        return timetable.service_dates(self.calendar_dates)

    @cached_property
    def service_sources(self) -> services.ServiceSources:
        """The inputs to the service fact table."""
        return services.ServiceSources(
            self.stop_times,
            self.trips,
            self.service_dates,
            self.lines,
            self.line_stops,
            self.dim_line,
            self.known_stops,
        )

    @cached_property
    def flows(self) -> DataFrame:
        """The surveyed origin-destination flows."""
        return ridership.origin_destination(self.workbooks)

    @cached_property
    def passages(self) -> DataFrame:
        """Vehicle passages and their delays, derived from the arrival history."""
        return passages.passage_delays(self.log)

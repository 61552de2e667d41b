"""Identifier parsing. Network ids have the format ``NETWORK:code``."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    instr,
    lit,
    lpad,
    split_part,
    substr,
    substring,
    substring_index,
)


def network_code(network_id: Column) -> Column:
    """Return the three-character network prefix."""
    return substring(network_id, 1, 3)


def local_code(network_id: Column) -> Column:
    """Return the second colon-delimited token, or an empty string if there is no colon."""
    return split_part(network_id, lit(":"), lit(2))


def without_network(network_id: Column) -> Column:
    """Return everything after the first colon, or the whole id if there is no colon."""
    return substr(network_id, instr(network_id, ":") + 1)


def line_of_pattern(pattern_id: Column) -> Column:
    """Extract the line id from a ``NETWORK:line:direction:variant`` pattern id."""
    return substring_index(pattern_id, ":", 2)


def stop_code(timetable_stop_id: Column) -> Column:
    """Convert a timetable stop id to a network stop code: its first four characters, left-padded with zeros."""
    return lpad(timetable_stop_id, 4, "0")


def file_stem(path: Column) -> Column:
    """Return the file name up to its first dot. Workbooks are named after the line they describe."""
    return substring_index(substring_index(path, "/", -1), ".", 1)

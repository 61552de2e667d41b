"""Extracts that handle schema drift by including every API field, declared or not."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    count,
    count_distinct,
    explode,
    inline,
    is_variant_null,
    lit,
    lower,
    posexplode,
    schema_of_variant,
    struct,
    try_element_at,
    when,
)
from pyspark.sql.types import DataType

from ridelake.functions.payloads import parse_payload
from ridelake.schemas import PAYLOAD_SCHEMAS
from ridelake.sources.api import get_latest_attempts
from ridelake.workspace import Scratch

# Maps each endpoint to its target extract and the extra columns added to the payload fields.
EXTRACTS = {
    "lines": ("transit_lines", []),
    "cities": ("cities", []),
    "clusters": ("line_clusters", ["line_id", "way_order"]),
    "stops": ("line_stops", ["line_id", "way_order"]),
}

# Column metadata key that stores the original API field name.
JSON_NAME_KEY = "json_name"


def extract_all_fields(
    responses: DataFrame, endpoint: str, scratch: Scratch
) -> DataFrame:
    """Flatten the latest responses into one row per element and one column per top-level field.

    Column names are lower-cased, with underscores appended to avoid collisions. A field whose values
    are all strings, all booleans or all integers gets that type, and one whose values are all numbers
    that fit a double becomes a double. Other fields become variants, which preserve mixed types.
    """
    latest_responses = get_latest_attempts(
        responses.filter(col("endpoint") == endpoint)
    )
    exploded_payload = posexplode(parse_payload("array<map<string, variant>>")).alias(
        "way_order", "fields"
    )
    records = scratch.pin(
        latest_responses.select(col("request_key").alias("line_id"), exploded_payload)
    )
    field_values = records.select(explode("fields"))
    field_types = field_values.groupBy("key").agg(
        collect_set(_infer_storage_type(col("value")))
    )

    _, extra_columns = EXTRACTS[endpoint]
    declared_types = _get_declared_types(endpoint)
    columns: dict[str, Column] = {}
    inferred_types = dict(field_types.collect())
    for field in [
        *declared_types,
        *sorted(inferred_types.keys() - declared_types.keys()),
    ]:
        name = re.sub(r"\W", "_", field.lower(), flags=re.ASCII)
        while not name or name in columns or name in extra_columns:
            name += "_"
        data_type = _resolve_common_type(
            set(inferred_types.get(field) or [declared_types.get(field, "string")])
        )
        value = try_element_at("fields", lit(field))
        columns[name] = when(~is_variant_null(value), value.cast(data_type)).alias(
            name, metadata={JSON_NAME_KEY: field}
        )
    return records.select(*columns.values(), *extra_columns)


def profile_fields(extract: DataFrame, endpoint: str) -> DataFrame:
    """Compute the non-null count, distinct string count and numeric range of each populated field."""
    fields = [column for column in extract.schema if JSON_NAME_KEY in column.metadata]
    name_value_pairs = [
        struct(lit(column.metadata[JSON_NAME_KEY]), col(column.name).cast("variant"))
        for column in fields
    ]
    value = col("value")
    value_type = schema_of_variant(value)
    number = when(value_type.rlike("^(BIGINT|DECIMAL|DOUBLE)"), value.cast("double"))
    return (
        extract.select(inline(array(*name_value_pairs)).alias("field", "value"))
        .filter(value.isNotNull())
        .select(
            "field",
            when(value_type == "STRING", value.cast("string")).alias("text"),
            number.alias("number"),
        )
        .groupBy("field")
        .agg(
            col("field").isin(list(_get_declared_types(endpoint))).alias("declared"),
            lit(extract.count()).cast("long").alias("row_count"),
            count("*").alias("filled"),
            count_distinct("text").alias("distinct_texts"),
            F.min("number").alias("least_number"),
            F.max("number").alias("greatest_number"),
        )
    )


def _get_declared_types(endpoint: str) -> dict[str, str]:
    return {
        field.name: field.dataType.simpleString()
        for field in DataType.fromDDL(PAYLOAD_SCHEMAS[endpoint]).elementType
    }


def _infer_storage_type(value: Column) -> Column:
    """Infer a value's narrowest type, or null for nulls. ``long`` marks an integer too large for a double."""
    value_type = schema_of_variant(value)
    fits_double = F.abs(value.cast("double")) < 2**53
    return (
        when(value_type.isin("STRING", "BOOLEAN"), lower(value_type))
        .when(value_type == "BIGINT", when(fits_double, "bigint").otherwise("long"))
        .when(
            value_type.rlike("^(DECIMAL|DOUBLE)"),
            when(fits_double, "double").otherwise("variant"),
        )
        .when(value_type != "VOID", "variant")
    )


def _resolve_common_type(types: set[str]) -> str:
    if types <= {"bigint", "long"}:
        return "bigint"
    if types <= {"bigint", "double"}:
        return "double"
    return types.pop() if len(types) == 1 else "variant"

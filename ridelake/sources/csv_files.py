"""Read and write UTF-8 CSV files with headers, matching columns by name."""

from __future__ import annotations

import csv
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    col,
    lit,
    monotonically_increasing_id,
    regexp_count,
    regexp_replace,
    replace,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from ridelake.functions.values import first_match
from ridelake.operators.merge import union_by_name
from ridelake.sources.folders import Folder
from ridelake.workspace import Scratch

_CSV_OPTIONS = {"header": True, "escape": '"', "encoding": "UTF-8"}

# Files with quoted line breaks are not splittable, so cap the size of each output file.
_MAX_ROWS_PER_FILE = 2_000_000

# Regex that values must match for each type to be inferred.
_TYPE_PATTERNS = {
    "bigint": r"-?(0|[1-9]\d*)",
    "double": r"-?(0|[1-9]\d{0,14})(\.\d+)?(E-?\d+)?",
    "boolean": r"(?i)true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp": r"\d{4}-\d\d-\d\d[T ].+",
}


def write_csv(rows: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write a CSV directory. Nulls and empty strings become empty fields; whitespace is preserved."""
    rows.write.mode(mode).options(
        **_CSV_OPTIONS,
        emptyValue="",
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        maxRecordsPerFile=_MAX_ROWS_PER_FILE,
    ).csv(path)


def read_csv(spark: SparkSession, pattern: str, schema: str | None = None) -> DataFrame:
    """Read all files that match a path or glob, aligning columns by case-insensitive header name.

    With a ``schema``, the result has exactly its columns and types. Otherwise, all columns are
    returned as strings with lower-case names. Missing columns and empty strings are read as null.
    In files with CRLF line endings, quoted line breaks are normalised to LF.

    A first pass detects each file's header and whether it has quoted line breaks. Only multiline
    files are read by a single task; others are split. Spark aligns the files in a scan by column
    position, so files are grouped by header and multiline flag, with one scan per group. Individual
    paths are listed only when there is more than one group.
    """
    with Scratch(spark) as scratch:
        file_metadata = scratch.pin(_describe_files(spark, pattern))
        file_groups = sorted(
            file_metadata.select("header", "multi_line").dropna().distinct().collect()
        )

        def get_group_paths(header: str, multi_line: bool) -> list[str]:
            matching_files = file_metadata.filter(
                (col("header") == header) & (col("multi_line") == multi_line)
            )
            return (
                [pattern]
                if len(file_groups) == 1
                else [file.path for file in matching_files.toLocalIterator()]
            )

        group_dfs = [
            _read_file_group(spark, *group, get_group_paths(*group))
            for group in file_groups
        ]
    if not group_dfs:
        raise FileNotFoundError(f"No CSV file with a header matches {pattern}")
    merged_df = union_by_name(group_dfs)
    if schema is None:
        return merged_df
    target_schema = StructType.fromDDL(schema)
    missing_columns = {
        name: lit(None)
        for name in target_schema.names
        if name.lower() not in merged_df.columns
    }
    return merged_df.withColumns(missing_columns).select(
        *(
            col(field.name).cast(field.dataType).alias(field.name)
            for field in target_schema
        )
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Cast each string column to the first type that matches all its values, inferred in one pass.

    Codes with leading zeros and all-null columns remain strings.
    """
    columns = {name: df[f"`{name}`"] for name in df.columns}
    type_exprs = [
        first_match(
            {dtype: _all_values_match_type(column, dtype) for dtype in _TYPE_PATTERNS},
            otherwise="string",
        )
        for column in columns.values()
    ]
    inferred_types = dict(zip(columns, df.agg(*type_exprs).first()))
    return df.select(
        *(
            column.cast(inferred_types[name]).alias(name)
            for name, column in columns.items()
        )
    )


def load_or_build(
    spark: SparkSession, path: str, schema: str, build: Callable[[], DataFrame]
) -> DataFrame:
    """Load the cached extract at ``path``, or build and save it if it is missing, incomplete or empty."""
    if Folder(spark, path).has("_SUCCESS"):
        cached_df = read_csv(spark, path, schema)
        if not cached_df.isEmpty():
            return cached_df
    extract_df = build()
    write_csv(extract_df, path)
    return extract_df


def _all_values_match_type(column: Column, dtype: str) -> Column:
    matches_type = (
        column.rlike(rf"\A({_TYPE_PATTERNS[dtype]})\z")
        & column.try_cast(dtype).isNotNull()
    )
    return bool_and(when(column.isNotNull(), matches_type))


def _describe_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Return each file's ``path``, ``header`` and ``multi_line`` flag (any line has an unclosed quote)."""
    lines = spark.read.text(pattern).select(
        "_metadata.file_path",
        struct(
            "_metadata.file_block_start", monotonically_increasing_id(), "value"
        ).alias("line"),
        (regexp_count("value", lit('"')) % 2 == 1).alias("unclosed"),
    )
    # Decode the URL-encoded path, then escape glob characters so that the reader treats it literally.
    decoded_path = url_decode(replace("file_path", lit("+"), lit("%2B")))
    escaped_path = regexp_replace(decoded_path, r"[\\*?\[\]{}]", r"\\$0")
    return (
        lines.filter("unclosed OR line.file_block_start = 0")
        .groupBy("file_path")
        .agg(
            F.min("line")["value"].alias("header"),
            F.max("unclosed").alias("multi_line"),
        )
        .select(escaped_path.alias("path"), "header", "multi_line")
    )


def _read_file_group(
    spark: SparkSession, header: str, multi_line: bool, paths: list[str]
) -> DataFrame:
    raw_names = next(csv.reader([header.lstrip("\N{BYTE ORDER MARK}")]))
    column_names = [
        raw_name.strip().lower() or f"column_{index}"
        for index, raw_name in enumerate(raw_names)
    ]
    reader = spark.read.schema(
        StructType([StructField(name, StringType()) for name in column_names])
    )
    return reader.options(**_CSV_OPTIONS, multiLine=multi_line).csv(paths)

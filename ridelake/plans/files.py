"""Jobs that ingest files into the raw layer. Here ``data_dir`` holds source files, not Parquet tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, array_join, col, count, length, size

from ridelake.functions.ids import file_stem
from ridelake.models.sheets import Workbooks
from ridelake.operators.checks import profile_columns
from ridelake.plans import survey_tables
from ridelake.schemas import CSV_TABLES, RAW_TABLE_SCHEMAS
from ridelake.sources.csv_files import infer_types, read_csv, write_csv
from ridelake.sources.warehouse import Warehouse
from ridelake.sources.workbooks import Decoder, decode_excel, read_workbooks
from ridelake.workspace import Scratch, run_concurrently


def load_csv_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Load the extracts and timetable files as typed raw tables, and profile every column.

    Each table is read from ``<table>.csv`` or ``<table>.txt``, either a file or a directory. The
    profile helps operators spot an incomplete delivery or a missing column.
    """
    warehouse = Warehouse(spark, output_dir, catalog_prefix)

    def load_table(name: str) -> DataFrame:
        df = read_csv(spark, f"{data_dir}/{name}.{{csv,txt}}", RAW_TABLE_SCHEMAS[name])
        return warehouse.replace(f"raw.{name}", df)

    raw_tables = run_concurrently(
        spark, *(partial(load_table, name) for name in CSV_TABLES)
    )
    return profile_columns(dict(zip(CSV_TABLES, raw_tables)))


def merge_csv_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    schema: str | None = None,
) -> DataFrame:
    """Union the CSV files matching a path or glob, aligning columns by header name.

    The result is written to ``raw.merged`` and exported as CSV. Without a ``schema``, types are inferred.
    """
    warehouse = Warehouse(spark, output_dir)
    df = read_csv(spark, data_dir, schema)
    merged_df = warehouse.replace("raw.merged", df if schema else infer_types(df))
    write_csv(merged_df, warehouse.csv_path("merged"))
    return merged_df


def load_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decoder: Decoder = decode_excel,
) -> DataFrame:
    """Decode ridership workbooks into ``raw.survey_sheet_rows`` and return size statistics per sheet."""
    sheet_rows = read_workbooks(spark, data_dir, decoder)
    return (
        Warehouse(spark, output_dir)
        .replace("raw.survey_sheet_rows", sheet_rows)
        .groupBy("path", "sheet", file_stem(col("path")).alias("line"))
        .agg(
            count("*").alias("row_count"),
            F.max("row_idx").alias("last_row_idx"),
            F.max(size("cells")).alias("width"),
            F.sum(size(array_compact("cells"))).alias("filled_cells"),
            F.sum(length(array_join("cells", ""))).alias("total_chars"),
        )
    )


def ingest_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    decoder: Decoder = decode_excel,
    database: Database | None = None,
) -> DataFrame:
    """Load a directory of workbooks into the three ridership tables and return a per-file audit report.

    Tables and rejects are written as in ``ingest_surveys``: only the delivered lines are overwritten.
    """
    warehouse = Warehouse(spark, output_dir)
    with Scratch(spark) as scratch:
        workbooks = Workbooks(
            scratch.pin(read_workbooks(spark, data_dir, decoder))
        ).inspected_once(scratch)
        survey_tables.store_tables(workbooks, warehouse, database)
        return warehouse.replace(
            "reports.last_delivery", survey_tables.audit_workbooks(workbooks)
        )

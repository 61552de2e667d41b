"""Batch and streaming readers for the raw Parquet tables in a data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ridelake.schemas import RAW_TABLE_SCHEMAS


def get_table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read exactly the columns in ``schema``, which also keeps partition values like ``03`` as strings."""
    target_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    df = spark.read.schema(target_schema).parquet(path)
    return df if df.columns == target_schema.names else df.select(*target_schema.names)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return read_parquet(
        spark, get_table_path(data_dir, table_name), RAW_TABLE_SCHEMAS[table_name]
    )


def read_all_files(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read ``path`` recursively, including files next to partition directories, which Spark normally skips."""
    return spark.read.schema(schema).parquet(path, recursiveFileLookup=True)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    path: str | None = None,
    max_batch_bytes: int = 100 * 2**30,
) -> DataFrame:
    """Read a raw table as a file stream, processing any backlog in size-limited micro-batches.

    ``path`` overrides the source with another directory that has the same schema.
    """
    reader = spark.readStream.schema(RAW_TABLE_SCHEMAS[table_name]).option(
        "maxBytesPerTrigger", max_batch_bytes
    )
    # A plain path must be a directory, whereas a glob can also match a single file. Recursive lookup
    # reads partition directories without inferring partition columns.
    return reader.parquet(
        path or get_table_path(data_dir, f"{{{table_name}}}"), recursiveFileLookup=True
    )

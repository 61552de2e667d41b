"""Parquet warehouse with tables organised by layer."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace
from pyspark.sql.types import StructType

from ridelake.functions.values import sql_literal
from ridelake.sources.folders import Folder
from ridelake.sources.tables import read_parquet, get_table_path
from ridelake.workspace import new_temp_path

# Default materialisation for the models in each layer.
_MATERIALISATION_BY_LAYER = {"staging": "view", "core": "table"}

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_listing_lock = Lock()


class Warehouse:
    """Reads and writes tables named ``layer.table``, stored at ``root/layer/table.parquet``.

    This layout lets other jobs use the ``raw`` layer as a data directory. ``root`` defaults to a
    new temporary directory on shared storage. If ``catalog_prefix`` is set, tables are also
    registered as external tables named ``<prefix>_<layer>.<table>``.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        catalog_prefix: str | None = None,
    ):
        if catalog_prefix and not catalog_prefix.isidentifier():
            raise ValueError(f"{catalog_prefix!r} cannot begin a database name")
        self.spark = spark
        self.root = root or new_temp_path(spark, "output")
        self._catalog_prefix = catalog_prefix

    def path(self, name: str) -> str:
        """Return the storage path of ``layer.table``."""
        layer, table = name.split(".")
        return get_table_path(f"{self.root}/{layer}", table)

    def csv_path(self, table: str) -> str:
        """Return the path of a table's CSV export."""
        return f"{self.root}/csv/{table}.csv"

    def read(self, name: str, schema: StructType | str) -> DataFrame:
        """Read a table with the given schema."""
        with _limit_listing_parallelism(self.spark):
            return read_parquet(self.spark, self.path(name), schema)

    def replace(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Overwrite the whole table with ``df`` and return the stored table."""
        return self._write(name, df, "overwrite", partition_by)

    def replace_partitions(
        self, name: str, df: DataFrame, *partition_by: str
    ) -> DataFrame:
        """Overwrite only the partitions present in ``df`` and return the stored table."""
        return self._write(name, df, "overwrite", partition_by, overwritten="dynamic")

    def reload_partitions(
        self, name: str, df: DataFrame, partitions: DataFrame
    ) -> DataFrame:
        """Overwrite the given partitions and return the stored table.

        ``partitions`` has a single string column of partition values. Listed partitions with no
        rows in ``df`` are truncated. Existing data is scanned only when there are any to truncate.
        """
        (column,) = partitions.columns
        if Folder(self.spark, self.path(name)).exists():
            value = coalesce(column, lit("")).alias(column)
            stale_partitions = partitions.select(value).subtract(
                df.select(value).distinct()
            )
            if not stale_partitions.isEmpty():
                self._empty_partitions(name, df, stale_partitions)
        return self.replace_partitions(name, df, column)

    def append(self, name: str, df: DataFrame, *partition_by: str) -> DataFrame:
        """Append ``df`` to a table, creating it if needed, and return the stored table."""
        return self._write(name, df, "append", partition_by)

    def view(self, name: str, df: DataFrame) -> DataFrame:
        """Register ``df`` as the temporary view ``layer_table`` without writing any data."""
        df.createOrReplaceTempView(name.replace(".", "_"))
        return df

    def sql_name(self, name: str) -> str:
        """Return the catalog name of ``layer.table``, or its temporary view name if no prefix is set."""
        return (
            f"{self._catalog_prefix}_{name}"
            if self._catalog_prefix
            else name.replace(".", "_")
        )

    def publish(self, name: str, df: DataFrame) -> None:
        """Overwrite a table and make it queryable under its ``sql_name``."""
        stored_df = self.replace(name, df)
        if not self._catalog_prefix:
            self.view(name, stored_df)

    def save_model(self, name: str, query: str, kind: str | None = None) -> None:
        """Save a query under its ``sql_name`` as a ``table``, or as a ``view`` evaluated on read.

        By default, staging models are views and core models are tables.
        """
        kind = kind or _MATERIALISATION_BY_LAYER[name.partition(".")[0]]
        target = self.sql_name(name)
        if kind not in ("view", "table"):
            raise ValueError(f"A model is a view or a table, not {kind!r}")
        if kind == "table":
            self.publish(name, self.spark.sql(query))
        elif self._catalog_prefix:
            self._make_room(target, "VIEW")
            self.spark.sql(f"CREATE OR REPLACE VIEW {target} AS {query}")
        else:
            self.spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {target} AS {query}")

    def _empty_partitions(
        self, name: str, template_df: DataFrame, partitions: DataFrame
    ) -> None:
        (column,) = partitions.columns
        folder = regexp_replace("_metadata.file_path", "/[^/]*$", "").alias("folder")
        with _limit_listing_parallelism(self.spark):
            stored_df = self.spark.read.schema(template_df.schema).parquet(
                self.path(name)
            )
        matched_df = (
            stored_df.select(column, folder)
            .fillna("", column)
            .distinct()
            .join(partitions, column)
        )
        for (uri,) in (
            matched_df.select("folder")
            .filter(col("folder").rlike(f"/{column}=[^/]*$"))
            .collect()
        ):
            template_df.drop(column).limit(0).write.mode("overwrite").parquet(
                unquote(uri)
            )

    def _write(
        self,
        name: str,
        df: DataFrame,
        mode: str,
        partition_by: tuple[str, ...],
        overwritten: str = "static",
    ) -> DataFrame:
        writer = df.write
        if partition_by:
            # Rebalance to coalesce small partitions into few files and split large ones across tasks.
            writer = df.hint("rebalance", *partition_by).write.partitionBy(
                *partition_by
            )
            writer = writer.option("partitionOverwriteMode", overwritten)
        writer.mode(mode).parquet(self.path(name))
        stored_df = self.read(name, df.schema)
        if self._catalog_prefix:
            self._register(name, stored_df.schema, partition_by)
        return stored_df

    def _register(
        self, name: str, schema: StructType, partition_by: tuple[str, ...]
    ) -> None:
        # Catalog tables list partition columns last, so a view restores the column order if needed.
        partition_cols_last = schema.names[len(schema) - len(partition_by) :] == list(
            partition_by
        )
        target = self.sql_name(name)
        table = target if partition_cols_last else f"{target}_files"
        location = sql_literal(Folder(self.spark, self.path(name)).uri)
        partition_clause = (
            f"PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
        )
        self._make_room(table, "EXTERNAL")
        self.spark.sql(f"""
            CREATE TABLE IF NOT EXISTS {table} ({schema.toDDL()})
            USING parquet {partition_clause} LOCATION {location}""")
        if partition_by:
            self.spark.catalog.recoverPartitions(table)
        self.spark.catalog.refreshTable(table)
        if not partition_cols_last:
            self._make_room(target, "VIEW")
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {target} AS SELECT {', '.join(schema.names)} FROM {table}"
            )

    def _make_room(self, target: str, table_type: str) -> None:
        """Create the database if needed and drop ``target`` if it is not of ``table_type``.

        Only views and external tables are dropped, so no data files are deleted.
        """
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {target.partition('.')[0]}")
        if self.spark.catalog.tableExists(target):
            existing_type = self.spark.catalog.getTable(target).tableType
            if existing_type != table_type and existing_type in ("VIEW", "EXTERNAL"):
                self.spark.sql(
                    f"DROP {'VIEW' if existing_type == 'VIEW' else 'TABLE'} {target}"
                )


@contextmanager
def _limit_listing_parallelism(spark: SparkSession) -> Iterator[None]:
    """Cap partition discovery at two tasks per core instead of one per directory, unless already set."""
    with _listing_lock:
        if spark.conf.get(_LISTING_PARALLELISM_KEY, None) is not None:
            yield
            return
        spark.conf.set(
            _LISTING_PARALLELISM_KEY, 2 * spark.sparkContext.defaultParallelism
        )
        try:
            yield
        finally:
            spark.conf.unset(_LISTING_PARALLELISM_KEY)

"""Long-format ridership table writes, shared by the decoded-row and workbook-file jobs."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, expr, lit

from ridelake.analytics.ridership import passengers
from ridelake.functions.ids import file_stem
from ridelake.models import ridership
from ridelake.models.sheets import Workbooks
from ridelake.operators.merge import union_by_name
from ridelake.sources.csv_files import write_csv
from ridelake.sources.database import Database
from ridelake.sources.warehouse import Warehouse
from ridelake.workspace import Scratch, run_concurrently

# Maps each long-format ridership table to the function that builds it.
_TABLE_BUILDERS = {
    "updown_per_cluster_inout": ridership.origin_destination,
    "updown_per_cluster_and_semline": ridership.by_connecting_line,
    "updown_per_cluster_and_mode": ridership.by_connecting_mode,
}
_REJECTED_CONDITION = "status NOT IN ('ok', 'skipped')"


def store_tables(
    workbooks: Workbooks, warehouse: Warehouse, database: Database | None
) -> dict[str, DataFrame]:
    """Overwrite the ridership and rejected-sheet partitions for the workbooks' transit lines.

    Return the full ridership tables by name. Each is also exported as a merged CSV. If ``database``
    is given, the new rows are appended to it as well.
    """
    with Scratch(warehouse.spark) as scratch:
        lines = scratch.pin(workbooks.lines())

        def write_table(name: str) -> DataFrame:
            table_df = store_per_line(
                warehouse, f"ridership.{name}", _TABLE_BUILDERS[name](workbooks), lines
            )
            write_csv(table_df, warehouse.csv_path(name))
            if database:
                database.append(
                    name, table_df.join(lines, "line", "semi").select(*table_df.columns)
                )
            return table_df

        write_rejects = partial(
            store_per_line,
            warehouse,
            "rejects.sheets",
            workbooks.catalog().filter(_REJECTED_CONDITION),
            lines,
        )
        *tables, _ = run_concurrently(
            warehouse.spark,
            *(partial(write_table, name) for name in _TABLE_BUILDERS),
            write_rejects,
        )
    return dict(zip(_TABLE_BUILDERS, tables))


def store_per_line(
    warehouse: Warehouse, name: str, rows: DataFrame, lines: DataFrame
) -> DataFrame:
    """Overwrite the partitions for ``lines`` with ``rows`` and return the full table."""
    # The line column is never null, but Spark reads an empty partition value back as null.
    return warehouse.reload_partitions(name, rows, lines).fillna("", "line")


def audit_workbooks(workbooks: Workbooks) -> DataFrame:
    """Count listed sheets, rejected sheets, rows per table and total passengers for each workbook."""
    count_columns = ["od_rows", "transfer_rows", "mode_rows"]
    flagged_dfs = [
        builder(workbooks, with_path=True).select(
            "path", "passengers_count", lit(True).alias(column)
        )
        for column, builder in zip(count_columns, _TABLE_BUILDERS.values())
    ]
    return (
        union_by_name(
            [
                workbooks.rows.select("path"),
                workbooks.catalog().select("path", "status"),
                *flagged_dfs,
            ]
        )
        .groupBy("path", file_stem(col("path")).alias("line"))
        .agg(
            count("status").alias("listed_sheets"),
            count_if(expr(_REJECTED_CONDITION)).alias("rejected_sheets"),
            *(count(column).alias(column) for column in count_columns),
            passengers().alias("control_total"),
        )
    )

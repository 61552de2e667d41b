"""Validation and estimates that depend on a ridership sheet's stop order and marginal totals."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    coalesce,
    col,
    desc,
    expr,
    get,
    greatest,
    lit,
    posexplode,
    row_number,
    size,
    transform,
    when,
)

from ridelake.functions.values import null_to_zero, to_number
from ridelake.models.sheets import (
    SHEET_KEYS,
    Workbooks,
    is_aggregated_over,
    is_total_row,
    get_margin_cell,
)
from ridelake.operators.balancing import balance_matrices
from ridelake.workspace import pin


def find_margin_mismatches(workbooks: Workbooks, tolerance: float = 0.5) -> DataFrame:
    """Find rows whose reported total is unparseable or differs from the cell sum by more than ``tolerance``."""
    cell_sum = aggregate(
        "value_columns",
        lit(0.0),
        lambda acc, column: acc
        + null_to_zero(to_number(get("cells", column["place"]))),
    )
    difference = F.round(F.abs(col("printed_total") - col("cell_sum")), 3)
    return (
        workbooks.body_rows(workbooks.layouts, once=True)
        .filter((size("margin_places") == 1) & ~is_total_row())
        .select(
            *SHEET_KEYS,
            "row_idx",
            col("label").alias("cluster_name"),
            cell_sum.alias("cell_sum"),
            to_number(get_margin_cell(0)).alias("printed_total"),
        )
        .filter(coalesce(difference > tolerance, lit(True)))
    )


def compute_load_profile(workbooks: Workbooks) -> DataFrame:
    """Compute boardings, alightings and on-board load at each stop of each single-direction matrix."""
    is_diagonal = col("to_position") == col("from_position")
    boardings = aggregate("onward", lit(0.0), lambda acc, count: acc + count)
    stops = (
        _explode_onward_cells(
            _extract_stop_rows(workbooks).withColumn("boarding", boardings)
        )
        .filter(is_diagonal | (col("count") > 0))
        .groupBy(*SHEET_KEYS, col("to_position").alias("stop_position"))
        .agg(
            F.max(when(is_diagonal, col("label"))).alias("cluster_name"),
            F.max(when(is_diagonal, col("boarding"))).alias("boardings"),
            F.sum("count").alias("alightings"),
        )
        .dropna(subset="cluster_name")
    )
    # Window partitions are bounded: each sheet now has at most one row per header cell.
    stop_order_window = Window.partitionBy(*SHEET_KEYS).orderBy("stop_position")
    peak_load_window = Window.partitionBy(*SHEET_KEYS).orderBy(
        desc("on_board"), "stop_position"
    )
    return (
        stops.withColumn(
            "on_board",
            F.sum(col("boardings") - col("alightings")).over(stop_order_window),
        )
        .withColumns(
            {name: F.round(name, 3) for name in ("boardings", "alightings", "on_board")}
        )
        .withColumn("is_peak", row_number().over(peak_load_window) == 1)
    )


def balance_flows(workbooks: Workbooks, iterations: int = 20) -> DataFrame:
    """Scale each single-direction matrix to match the observed boarding and alighting counts."""
    stops = pin(_extract_stop_rows(workbooks))
    alighting_targets = stops.selectExpr(
        *SHEET_KEYS, "from_position AS col", "counted_off AS col_target"
    )
    cells = (
        _explode_onward_cells(stops)
        .filter("count > 0")
        .selectExpr(
            *SHEET_KEYS,
            "from_position AS row",
            "to_position AS col",
            "count AS value",
            "counted_on AS row_target",
        )
        .join(alighting_targets, [*SHEET_KEYS, "col"], "left")
        .fillna(0.0, "col_target")
    )
    return balance_matrices(cells, SHEET_KEYS, iterations).selectExpr(
        *SHEET_KEYS,
        "row AS from_position",
        "col AS to_position",
        "value AS surveyed",
        "balanced",
    )


def _extract_stop_rows(workbooks: Workbooks) -> DataFrame:
    """Extract the rows of the single-direction matrices, where row k and value column k are the k-th stop.

    ``onward`` holds the passenger count for each downstream stop. Stops are matched by position
    because labels may not be unique.
    """
    downstream_columns = expr(
        "slice(value_columns, int(row_number) + 1, size(value_columns))"
    )
    onward_counts = transform(
        downstream_columns, lambda column: _parse_count(get("cells", column["place"]))
    )
    return (
        workbooks.body_rows(["MD"], once=True)
        .filter(
            ~is_aggregated_over("line_direction")
            & expr("row_number <= size(value_columns)")
        )
        .select(
            *SHEET_KEYS,
            col("row_number").cast("int").alias("from_position"),
            "label",
            onward_counts.alias("onward"),
            _parse_count(get_margin_cell(0)).alias("counted_on"),
            _parse_count(get_margin_cell(1)).alias("counted_off"),
        )
    )


def _explode_onward_cells(stop_rows: DataFrame) -> DataFrame:
    """Explode each row into one ``count`` per ``to_position``, from the origin stop (count 0) to the last."""
    cells = posexplode(array_prepend("onward", 0.0)).alias("ahead", "count")
    return stop_rows.select("*", cells).withColumn(
        "to_position", expr("from_position + ahead")
    )


def _parse_count(cell: Column) -> Column:
    return greatest(to_number(cell), lit(0.0))

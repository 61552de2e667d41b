"""Long-format ridership tables, unpivoted from the workbook matrices.

Sheets overlap: ``ALL`` rollups appear alongside their breakdowns. Filter each breakdown dimension to
one level before summing, or passengers will be double-counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    exists,
    explode,
    get,
    inline,
    posexplode,
    size,
    sort_array,
    when,
)

from ridelake.functions.clocks import parse_band_bounds, day_part
from ridelake.functions.values import to_number
from ridelake.models.sheets import (
    BREAKDOWN_LEVELS,
    SHEET_KEYS,
    Workbooks,
    is_aggregated_over,
    is_total_row,
)


def origin_destination(workbooks: Workbooks, with_path: bool = False) -> DataFrame:
    """Return passenger counts by boarding and alighting cluster, excluding same-cluster pairs."""
    return (
        _unpivot_cells(workbooks, "MD")
        .filter("label != title")
        .selectExpr(
            "label AS up_cluster_name",
            "title AS down_cluster_name",
            "passengers_count",
            *BREAKDOWN_LEVELS,
            "line",
            *(["path"] if with_path else []),
        )
    )


def filter_rows_with_flows(workbooks: Workbooks) -> DataFrame:
    """Return the matrix rows that contain at least one flow, without unpivoting them."""
    has_flow = exists("value_columns", lambda column: column["title"] != col("label"))
    return workbooks.body_rows(["MD"], once=True).filter(~is_total_row() & has_flow)


def get_cluster_names(workbooks: Workbooks) -> DataFrame:
    """Return the distinct ``line`` and ``survey_name`` pairs among flow origins and destinations."""
    # A column title with no incoming flow equals the label of its sheet's rows, so it is included anyway.
    flow_endpoints = explode(array(array("label"), "value_columns.title")).alias(
        "names"
    )
    name_arrays = (
        filter_rows_with_flows(workbooks)
        .select(*SHEET_KEYS, "line", flow_endpoints)
        .distinct()
    )
    return name_arrays.select("line", explode("names").alias("survey_name")).distinct()


def filter_rows_with_mode_counts(workbooks: Workbooks) -> DataFrame:
    """Return the sheet rows that contain at least one transfer count by mode, without unpivoting them."""
    return workbooks.body_rows(["MMOD", "DMOD"], once=True).filter(
        ~is_total_row() & (size("value_columns") > 0)
    )


def by_connecting_line(workbooks: Workbooks, with_path: bool = False) -> DataFrame:
    """Return counts of passengers transferring from (``up``) or to (``down``) each connecting line."""
    return _select_transfers(
        _unpivot_cells(workbooks, "MLIG", "DLIG"), "target_line", "MLIG", with_path
    )


def by_connecting_mode(
    workbooks: Workbooks, boardings_are_up: bool = False, with_path: bool = False
) -> DataFrame:
    """Return passenger counts by the mode of travel used to reach or leave the line.

    The warehouse table marks every row ``down``. Set ``boardings_are_up`` to mark boardings ``up``.
    """
    up_typology = "MMOD" if boardings_are_up else None
    return _select_transfers(
        _unpivot_cells(workbooks, "MMOD", "DMOD"), "target_mode", up_typology, with_path
    )


def fact_stop_flow(flows: DataFrame) -> DataFrame:
    """Return the origin-destination rows that are broken down by trip purpose."""
    return flows.filter(~is_aggregated_over("goal"))


def dim_time(mode_transfers: DataFrame) -> DataFrame:
    """Build the time dimension from the bands in use, numbered by label order and classified by end time."""
    # The collected set is bounded by the number of bands in the code list.
    bands = mode_transfers.filter(~is_aggregated_over("timelaps")).agg(
        collect_set("timelaps").alias("labels")
    )
    start, end = parse_band_bounds(col("timelaps_label"))
    return bands.select(
        posexplode(sort_array("labels")).alias("place", "timelaps_label")
    ).select(
        (col("place") + 1).cast("long").alias("timelaps_id"),
        "timelaps_label",
        start.alias("start_hour"),
        end.alias("end_hour"),
        day_part(end).alias("hour_class"),
    )


def _unpivot_cells(workbooks: Workbooks, *typologies: str) -> DataFrame:
    """Unpivot to one row per value cell. Blanks count as 0 passengers and non-numeric text becomes null."""
    cell = get("cells", "place")
    return (
        workbooks.body_rows(typologies)
        .filter(~is_total_row())
        .select("*", inline("value_columns"))
        .withColumn(
            "passengers_count", when(cell.isNull(), 0.0).otherwise(to_number(cell))
        )
    )


def _select_transfers(
    cells: DataFrame, target_col: str, up_typology: str | None, with_path: bool
) -> DataFrame:
    return cells.select(
        col("label").alias("cluster_name"),
        col("title").alias(target_col),
        "passengers_count",
        when(col("typology") == up_typology, "up").otherwise("down").alias("up_down"),
        *BREAKDOWN_LEVELS,
        "line",
        *(["path"] if with_path else []),
    )

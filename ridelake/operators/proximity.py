"""Geospatial distance joins, implemented as equi-joins on grid cells.

The grid uses 3D Cartesian cubes rather than latitude and longitude, so the poles and the
antimeridian need no special handling.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    cos,
    count,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    xxhash64,
)

from ridelake.functions.geo import METRES_PER_DEGREE, haversine_metres
from ridelake.operators.graphs import with_component
from ridelake.operators.merge import union_by_name
from ridelake.operators.skew import (
    broadcast_if_small,
    get_shuffle_partitions,
    prepare_for_skew_join,
)
from ridelake.workspace import Scratch, pin

_EARTH_RADIUS = math.degrees(METRES_PER_DEGREE)
# Floating-point tolerances for the cell size and for distances to cell boundaries.
_MARGIN = 1.001
_TOLERANCE_METRES = 0.001
_CELL_COLUMNS = ["_x", "_y", "_z"]


def join_within_distance(
    points: DataFrame, others: DataFrame, metres: float, max_cell_sites: int = 256
) -> DataFrame:
    """Join ``points`` to ``others`` where ``position`` is at most ``metres`` from ``other_position``.

    Adds the distance as a ``metres`` column. Cells are as wide as the search diameter, so each
    search covers two cells per axis and each pair is produced once. Hot cells with more than
    ``max_cell_sites`` rows of ``others`` are salted to spread their pairs across tasks.
    """
    cell_size = 2 * metres * _MARGIN
    probes, sites, join_keys = (
        _explode_neighbour_cells(points, cell_size),
        _with_cell(others, "other_position", cell_size),
        _CELL_COLUMNS,
    )
    salts_per_cell = ceil(count("*") / max_cell_sites).alias("_shares")
    hot_cells = sites.groupBy(*_CELL_COLUMNS).agg(salts_per_cell).filter("_shares > 1")
    if not hot_cells.isEmpty():
        hot_cells, join_keys = broadcast_if_small(pin(hot_cells)), [
            *_CELL_COLUMNS,
            "_salt",
        ]
        num_salts = coalesce("_shares", lit(1))
        salts = explode(sequence(lit(0), num_salts - 1)), pmod(
            xxhash64(*others.columns), num_salts
        )
        # An explicit partition count stops AQE from coalescing partitions because their input is small.
        probes, sites = (
            df.join(hot_cells, _CELL_COLUMNS, "left")
            .select(*df.columns, salt.alias("_salt"))
            .repartition(get_shuffle_partitions(df), *join_keys)
            for df, salt in zip((probes, sites), salts)
        )
    return (
        probes.join(sites, join_keys)
        .drop(*join_keys)
        .withColumn("metres", _distance_column())
        .filter(col("metres") <= metres)
    )


def find_nearest_within(
    points: DataFrame, targets: DataFrame, metres: float, max_cell_sites: int = 512
) -> DataFrame:
    """Add each point's in-range target count (``in_reach``), ``nearest_id`` and distance (``metres``).

    Both inputs need a ``position``, and targets need an ``id``. Ties go to the smallest ID. Rows
    sharing a position are treated as one site. Pairwise distances are computed only in sparse
    cells: a hot cell is counted in bulk if it is fully in range, and is otherwise subdivided.
    """
    sites = targets.groupBy(col("position").alias("other_position")).agg(
        count("*").alias("targets"), F.min("id").alias("nearest_id")
    )
    cell_size = 2 * metres * _MARGIN
    probes = _explode_neighbour_cells(points.select("position").distinct(), cell_size)
    probes = probes.withColumn("counted", lit(False))
    partial_results = []
    while True:
        indexed_sites = _with_cell(sites, "other_position", cell_size)
        cells = indexed_sites.groupBy(*_CELL_COLUMNS).agg(
            count("*").alias("sites"), F.sum("targets").alias("targets")
        )
        hot_cells = prepare_for_skew_join(cells.filter(col("sites") > max_cell_sites))
        if cell_size < _TOLERANCE_METRES or hot_cells.isEmpty():
            partial_results.append(_find_sites_in_range(probes, indexed_sites, metres))
            break
        partial_results.append(
            _find_sites_in_range(
                probes.join(hot_cells, _CELL_COLUMNS, "anti"), indexed_sites, metres
            )
        )
        bulk_counts, probes = _refine_cells(
            probes.join(hot_cells, _CELL_COLUMNS), cell_size, metres
        )
        partial_results.append(bulk_counts)
        cell_size /= 2

    nearest = (
        union_by_name(partial_results)
        .groupBy("position")
        .agg(F.sum("targets").alias("in_reach"), F.min("hit").alias("hit"))
        .select("position", "in_reach", "hit.nearest_id", "hit.metres")
    )
    return points.join(prepare_for_skew_join(nearest), "position", "left").fillna(
        0, "in_reach"
    )


def group_by_proximity(
    points: DataFrame, metres: float, max_cell_pairs: int = 4096
) -> DataFrame:
    """Return each ``id`` with ``group_id``, the smallest ID in its single-linkage cluster.

    Cells are small enough that all points in a cell are within ``metres`` of each other. One
    in-range pair is then enough to connect two cells, so the number of edges per cell is bounded
    regardless of point density.
    """
    cell_size = metres / math.sqrt(3) / _MARGIN
    indexed_points = _with_cell(points, "position", cell_size)
    representative_ids = indexed_points.groupBy(*_CELL_COLUMNS).agg(
        F.min("id").alias("head")
    )
    members = pin(
        indexed_points.join(
            prepare_for_skew_join(representative_ids), _CELL_COLUMNS
        ).select("id", "head", "position")
    )

    representatives = members.filter("id = head").select("head", "position")
    nearby_cells = join_within_distance(
        representatives.toDF("src", "position"),
        representatives.toDF("dst", "other_position"),
        3 * metres,
    ).filter("src < dst")
    is_in_range = col("metres") <= metres
    unresolved_pairs = nearby_cells.filter(~is_in_range)
    member_edges = _find_connected_cells(
        unresolved_pairs,
        members.select("position").distinct(),
        cell_size,
        metres,
        max_cell_pairs,
    )
    edges = nearby_cells.filter(is_in_range).select("src", "dst").union(member_edges)
    return with_component(members, "head", edges).selectExpr(
        "id", "component AS group_id"
    )


def _find_connected_cells(
    pairs: DataFrame, points: DataFrame, cell_size: float, metres: float, max_pairs: int
) -> DataFrame:
    """Return ``src`` and ``dst`` for the cell pairs linked by two points at most ``metres`` apart.

    Each cell in ``pairs`` is identified by a position inside it. A pair is pruned if its bounding
    boxes are too far apart, and accepted if its representative points are in range. Otherwise its
    points are compared pairwise if that takes at most ``max_pairs`` comparisons, and both cells
    are split into octants if it takes more.
    """

    def get_cell_key(position_col: str, width: float) -> Column:
        return struct(
            *(
                floor(coord).alias(name)
                for name, coord in zip(
                    _CELL_COLUMNS, _to_grid_coordinates(position_col, width)
                )
            )
        )

    coords = _to_grid_coordinates("position", 1)
    bounding_box = struct(
        count("*").alias("spots"),
        F.min("position").alias("spot"),
        array(*map(F.min, coords)).alias("low"),
        array(*map(F.max, coords)).alias("high"),
    )
    gaps = [
        f"greatest(box.low[{axis}] - other.high[{axis}], other.low[{axis}] - box.high[{axis}], 0)"
        for axis in range(3)
    ]
    boxes_in_range = (
        sqrt(sum(expr(gap) ** 2 for gap in gaps)) <= metres + _TOLERANCE_METRES
    )
    is_in_range = haversine_metres(col("box.spot"), col("other.spot")) <= metres

    unresolved_pairs = pairs.select(
        "src",
        "dst",
        get_cell_key("position", cell_size),
        get_cell_key("other_position", cell_size),
    )
    edge_batches, parent_size = [], cell_size
    with Scratch(pairs.sparkSession) as scratch:
        while True:
            indexed_points = points.withColumns(
                {
                    "whole": get_cell_key("position", parent_size),
                    "part": get_cell_key("position", cell_size),
                }
            )
            boxes = indexed_points.groupBy("whole", "part").agg(
                bounding_box.alias("box")
            )
            use_pairwise = expr(f"box.spots * other.spots <= {max_pairs}") | lit(
                cell_size < _TOLERANCE_METRES
            )
            candidates = scratch.pin(
                unresolved_pairs.toDF("src", "dst", "whole", "other_whole")
                .join(boxes, "whole")
                .join(boxes.toDF("other_whole", "other_part", "other"), "other_whole")
                .filter(boxes_in_range)
                .select(
                    "src",
                    "dst",
                    "part",
                    "other_part",
                    is_in_range.alias("touches"),
                    use_pairwise.alias("few"),
                )
            )
            pairwise_matches = (
                candidates.filter("few AND NOT touches")
                .join(indexed_points.select("part", "position"), "part")
                .join(
                    indexed_points.selectExpr(
                        "part AS other_part", "position AS other_position"
                    ),
                    "other_part",
                )
                .filter(_distance_column() <= metres)
            )
            edge_batches.append(
                candidates.filter("touches")
                .select("src", "dst")
                .union(pairwise_matches.select("src", "dst"))
            )
            dense_pairs = candidates.filter("NOT few AND NOT touches").drop(
                "touches", "few"
            )
            if dense_pairs.isEmpty():
                return pin(union_by_name(edge_batches).distinct())
            unresolved_pairs = dense_pairs.join(
                edge_batches[-1], ["src", "dst"], "anti"
            )
            parent_size, cell_size = cell_size, cell_size / 2


def _find_sites_in_range(
    probes: DataFrame, sites: DataFrame, metres: float
) -> DataFrame:
    """Return the sites in each probed cell that are within ``metres`` of the probe's position."""
    return (
        probes.join(sites, _CELL_COLUMNS)
        .withColumn("metres", _distance_column())
        .filter(col("metres") <= metres)
        .selectExpr(
            "position",
            "if(counted, 0, targets) AS targets",
            "(metres, nearest_id) AS hit",
        )
    )


def _refine_cells(
    probes: DataFrame, cell_size: float, metres: float
) -> tuple[DataFrame, DataFrame]:
    """Return target counts for cells fully in range, and octant probes for cells needing refinement."""
    offsets = [
        F.abs(coord - col(name) - 0.5)
        for name, coord in zip(
            _CELL_COLUMNS, _to_grid_coordinates("position", cell_size)
        )
    ]
    min_distance = cell_size * sqrt(
        sum(greatest(offset - 0.5, lit(0)) ** 2 for offset in offsets)
    )
    max_distance = (
        cell_size * sqrt(sum((offset + 0.5) ** 2 for offset in offsets))
        + _TOLERANCE_METRES
    )
    chord = 2 * _EARTH_RADIUS * math.sin(metres / _EARTH_RADIUS / 2)
    candidates = pin(
        probes.filter(min_distance <= chord + _TOLERANCE_METRES).withColumns(
            {
                "inside": max_distance <= chord,
                "may_hold_nearest": min_distance
                <= F.min(max_distance).over(Window.partitionBy("position")),
            }
        )
    )
    child_probes = candidates.filter("may_hold_nearest OR NOT inside").selectExpr(
        "position", *_CELL_COLUMNS, "counted OR inside AS counted"
    )
    for name in _CELL_COLUMNS:
        child_probes = child_probes.withColumn(
            name, expr(f"explode(array(2 * {name}, 2 * {name} + 1))")
        )
    return (
        candidates.filter("inside AND NOT counted").select("position", "targets"),
        child_probes,
    )


def _distance_column() -> Column:
    return haversine_metres(col("position"), col("other_position"))


def _to_grid_coordinates(position_col: str, cell_size: float) -> list[Column]:
    """Convert a position to Earth-centred Cartesian coordinates, in units of ``cell_size``."""
    lat = radians(f"{position_col}.lat")
    lon = radians(f"{position_col}.lon")
    unit_vector = cos(lat) * cos(lon), cos(lat) * sin(lon), sin(lat)
    return [coord * (_EARTH_RADIUS / cell_size) for coord in unit_vector]


def _with_cell(points: DataFrame, position_col: str, cell_size: float) -> DataFrame:
    return points.withColumns(
        dict(
            zip(
                _CELL_COLUMNS, map(floor, _to_grid_coordinates(position_col, cell_size))
            )
        )
    )


def _explode_neighbour_cells(points: DataFrame, cell_size: float) -> DataFrame:
    """Explode each point into eight rows, one per cell adjoining its nearest grid corner."""
    for name, coord in zip(_CELL_COLUMNS, _to_grid_coordinates("position", cell_size)):
        lower_index = floor(coord - 0.5)
        points = points.withColumn(name, explode(array(lower_index, lower_index + 1)))
    return points

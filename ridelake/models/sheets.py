"""Parsing and validation of ridership workbook sheets.

A workbook describes one line. Its contents sheet lists the sheets to read. A sheet's name encodes its
*typology*, which determines its layout, and the direction, time band and trip purpose that it covers.

A single shuffle co-locates a sheet's rows with its contents entries, and each is then annotated with
the sheet's header and status. A sheet too large for one task is split across several.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from functools import cached_property, reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    expr,
    get,
    isnull,
    size,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from ridelake import lookups
from ridelake.functions.ids import file_stem
from ridelake.functions.values import evaluate_once, first_match, lookup
from ridelake.lookups import ALL, SheetLayout
from ridelake.operators.sequences import (
    CUMULATIVE_FRAME,
    UNBOUNDED_FRAME,
    MaxFold,
    GroupSizes,
    Sum,
    scan,
)
from ridelake.workspace import Scratch

SHEET_KEYS = ["path", "sheet"]
BREAKDOWN_LEVELS = ["line_direction", "timelaps", "goal"]

_INDEXED_TITLES_EXPR = (
    "transform(cells, (title, place) -> struct(place AS place, title AS title))"
)


@dataclass(frozen=True)
class Workbooks:
    """Decoded sheet ``rows``, with the layouts and code lookups needed to parse them."""

    rows: DataFrame
    layouts: Mapping[str, SheetLayout] = field(
        default_factory=lookups.SHEET_LAYOUTS.copy
    )
    directions: Collection[str] = lookups.DIRECTIONS
    bands: Mapping[str, str] = field(default_factory=lookups.TIME_BANDS.copy)
    purposes: Mapping[str, str] = field(default_factory=lookups.PURPOSES.copy)
    inspection: DataFrame | None = None

    def inspected_once(self, scratch: Scratch, *typologies: str) -> Workbooks:
        """Return a copy with the given typologies (all by default) validated and materialised for reuse."""
        return replace(
            self, inspection=scratch.pin(self._inspected(typologies or self.layouts))
        )

    def lines(self) -> DataFrame:
        """Return each ``line`` that has a workbook, readable or not."""
        return self.rows.select(file_stem(col("path")).alias("line")).distinct()

    def catalog(self) -> DataFrame:
        """Return every contents entry with its parsed sheet name and validation status."""
        entries = (
            self._inspected(self.layouts)
            .filter("is_entry")
            .withColumns(self._meaning_of_name)
        )
        return entries.selectExpr(
            "path",
            "row_idx AS list_position",
            "sheet",
            "line",
            "typology",
            *BREAKDOWN_LEVELS,
            "status",
        )

    def body_rows(self, typologies: Collection[str], once: bool = False) -> DataFrame:
        """Return the rows below the header in the valid, listed sheets of the given typologies.

        Each row has a 1-based ``row_number``, ``label`` and ``cells``, plus its sheet's ``line``,
        ``typology``, breakdown levels, ``value_columns`` (``place`` and ``title``) and ``margin_places``.
        Rows are repeated for each contents entry that lists their sheet, unless ``once`` is set.
        """
        rows = (
            self._inspected(typologies)
            .filter(
                expr("is_body AND listings > 0 AND status = 'ok'")
                & self._typology.isin(*typologies)
            )
            .withColumns(
                {**self._meaning_of_name, "label": get("cells", "header.label_place")}
            )
            .select("*", "header.value_columns", "header.margin_places")
        )
        return (
            rows
            if once
            else rows.selectExpr("*", "explode(sequence(1, listings)) AS listing")
        )

    def _inspected(self, typologies: Collection[str]) -> DataFrame:
        """Return contents entries and sheet rows, annotated with their sheet's ``header`` and ``status``."""
        if self.inspection is not None:
            return self.inspection
        sheet = col("sheet")
        is_entry = sheet == lookups.CONTENTS_SHEET
        matches_typology = reduce(or_, map(sheet.startswith, typologies))
        header_offset = when(~is_entry, col("row_idx") - self._layout("header_row"))
        keyed_rows = (
            self.rows.filter(is_entry | (matches_typology & (header_offset >= 0)))
            .select(
                "path",
                when(is_entry, get("cells", 0)).otherwise(sheet).alias("sheet"),
                "row_idx",
                "cells",
                is_entry.alias("is_entry"),
                (header_offset > 0).alias("is_body"),
            )
            .dropna(subset="sheet")
        )
        sheet_folds = {
            "header": MaxFold(when(~col("is_body"), self._header), UNBOUNDED_FRAME),
            "listings": Sum(expr("int(is_entry)"), UNBOUNDED_FRAME),
            "row_number": Sum(expr("int(is_body)"), CUMULATIVE_FRAME),
        }
        is_unlabelled = expr("is_body AND get(cells, header.label_place) IS NULL")
        status_conditions = {
            "skipped": ~self._typology.isin(*self.layouts),
            "no_header": isnull("header"),
            "no_label_column": isnull("header.label_place"),
            "no_margin": array_contains("header.margin_places", -1),
            "blank_label": col("blank_label"),
        }
        # A group is one sheet plus its contents entries, so it can only be a hot key if some sheet is.
        sized_by = self._sheet_sizes if self._sheet_sizes.is_hot is None else keyed_rows
        passes = sheet_folds, {"blank_label": MaxFold(is_unlabelled, UNBOUNDED_FRAME)}
        scanned = scan(keyed_rows, SHEET_KEYS, ["row_idx"], *passes, sized_by=sized_by)
        return scanned.withColumn(
            "status", first_match(status_conditions, otherwise="ok")
        )

    @cached_property
    def _sheet_sizes(self) -> GroupSizes:
        """Sheet sizes, computed once and without reading any cells."""
        return GroupSizes.of(self.rows, SHEET_KEYS)

    @cached_property
    def _header(self) -> Column:
        """The column layout parsed from a header row's ``cells``. A missing margin has index -1."""

        def find_indices(titles: Column) -> Column:
            return transform(
                titles, lambda title: array_position("cells", title).cast("int") - 1
            )

        def build_header(layout: Column) -> Column:
            def is_value_column(column: Column) -> Column:
                is_margin = array_contains(layout["margins"], column["title"])
                return (
                    column["title"].isNotNull()
                    & (column["place"] != layout["label"])
                    & ~is_margin
                )

            return struct(
                layout["label"].alias("label_place"),
                find_indices(layout["margins"]).alias("margin_places"),
                F.filter(expr(_INDEXED_TITLES_EXPR), is_value_column).alias(
                    "value_columns"
                ),
            )

        label_index = array_min(
            array_remove(find_indices(self._layout("label_titles")), -1)
        )
        has_direction = self._meaning_of_name["line_direction"] != ALL
        margin_titles = coalesce(
            when(has_direction, self._layout("directed_margin_titles")),
            self._layout("margin_titles"),
        )
        return evaluate_once(
            struct(label_index.alias("label"), margin_titles.alias("margins")),
            build_header,
        )

    @cached_property
    def _meaning_of_name(self) -> dict[str, Column]:
        """Parse sheet names like ``MD-S1-PPM``. A final third code overrides a second of the same type."""
        codes = split("sheet", "-")
        second = get(codes, 1)
        third = when(size(codes) == 3, get(codes, 2))
        return {
            "line": file_stem(col("path")),
            "typology": self._typology,
            "line_direction": when(second.isin(*self.directions), second).otherwise(
                ALL
            ),
            "timelaps": coalesce(
                lookup(third, self.bands), lookup(second, self.bands, ALL)
            ),
            "goal": coalesce(
                lookup(third, self.purposes), lookup(second, self.purposes, ALL)
            ),
        }

    @cached_property
    def _typology(self) -> Column:
        return substring_index("sheet", "-", 1)

    def _layout(self, attr: str) -> Column:
        return lookup(
            self._typology,
            {name: getattr(layout, attr) for name, layout in self.layouts.items()},
        )


def is_total_row() -> Column:
    """Check whether a body row holds totals. A real stop whose name contains the marker also matches."""
    return col("label").contains(lookups.TOTAL_MARKER)


def get_margin_cell(margin_index: int) -> Column:
    """Return a body row's cell for the margin at the given 0-based index in its sheet's layout."""
    return get("cells", get("margin_places", margin_index))


def is_aggregated_over(*levels: str) -> Column:
    """Check whether a row comes from a sheet that is not broken down by any of these levels."""
    return expr(" AND ".join(f"{level} = '{ALL}'" for level in levels))

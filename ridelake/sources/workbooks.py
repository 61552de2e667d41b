"""Read workbooks into a single table of sheet rows, regardless of each sheet's column count."""

from __future__ import annotations

import io
import json
import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from ridelake.schemas import RAW_TABLE_SCHEMAS

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Workbook path, sheet name, zero-based row index and cell values (None for blank cells).
SheetRow = tuple[str, str, int, list[str | None]]
Decoder = Callable[[str, bytes], Iterable[SheetRow]]

_ROWS_PER_BATCH = 10_000
_ARROW_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "sheet": pa.string(),
        "row_idx": pa.int32(),
        "cells": pa.list_(pa.string()),
    }
)


def decode_excel(path: str, content: bytes) -> Iterator[SheetRow]:
    """Decode an Excel file with pandas. Requires ``xlrd`` or ``openpyxl``."""
    sheets = pd.read_excel(
        io.BytesIO(content), sheet_name=None, header=None, dtype=object, na_filter=False
    )
    for sheet_name, sheet_pdf in sheets.items():
        for row_idx, values in enumerate(sheet_pdf.itertuples(index=False)):
            yield path, sheet_name, row_idx, [_cell_to_text(value) for value in values]


def decode_json_lines(path: str, content: bytes) -> Iterator[SheetRow]:
    """Decode a JSON Lines workbook export with the fields ``sheet``, ``row_idx`` and ``cells``.

    An optional ``path`` field identifies the source workbook and overrides the file path.
    """
    for line in content.splitlines():
        row = json.loads(line)
        yield row.get("path", path), row["sheet"], row["row_idx"], row["cells"]


def read_workbooks(
    spark: SparkSession, input_dir: str, decoder: Decoder = decode_excel
) -> DataFrame:
    """Decode every file under ``input_dir`` in parallel on the executors. Fails on a missing path."""

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for path, content in zip(batch["path"], batch["content"])
            for row in decoder(path.as_py(), content.as_py())
        )
        while chunk := list(islice(rows, _ROWS_PER_BATCH)):
            yield pa.record_batch(list(zip(*chunk)), schema=_ARROW_SCHEMA)

    reader = spark.read.format("binaryFile")
    files = reader.load(input_dir, recursiveFileLookup=True, ignoreMissingFiles=False)
    return files.select("path", "content").mapInArrow(
        decode_batches, RAW_TABLE_SCHEMAS["survey_sheet_rows"]
    )


def _cell_to_text(value) -> str | None:
    if pd.isna(value) or value == "":
        return None
    if isinstance(value, float):
        return np.format_float_positional(value, trim="-")
    return str(value)

"""Small test corpora and helpers. All corpus text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import assert_rows_equal, get_sample_dir

DOCUMENT_SCHEMA = pa.schema({"doc_id": pa.int64(), "text": pa.string()})

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "key bucket owner chain hot kept keep_id row rest identity copy new score label counts words ids size "
    "group node content spans passage license start length offset text_hash digest"
).split()


def generate_text(seed: int, num_words: int = 60) -> str:
    """Generate sentences of random pseudo-words, different for each seed."""
    rng = random.Random(seed)
    syllables = "ta ri mo ne lu sa ke do vi pa ro mi".split()
    words = [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    sentences = [
        " ".join(words[start : start + 9]).capitalize() + "."
        for start in range(0, num_words, 9)
    ]
    return "".join(sentence + rng.choice(" \n") for sentence in sentences).strip()


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "word"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (6, generate_text(6)),
    (6, generate_text(60)),
    (None, generate_text(7)),
    (None, None),
    (-8, "é中文 🚌\x00   İ ß﻿"),
    (2**63 - 1, generate_text(9, 30_000)),
    (10, "x" * 20_000),
]


def to_arrow_table(
    rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> pa.Table:
    """Convert row tuples to an Arrow table."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def frame(
    spark: SparkSession, rows: Iterable[tuple], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with extra columns whose names collide with the operators' internal columns."""
    return spark.createDataFrame(to_arrow_table(rows, schema)).withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, lit("extra"))
    )


def write_corpus(data_dir: Path, **tables: pa.Table) -> str:
    """Write each table as a Parquet file and return the data directory path."""
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def sample_rows(table_name: str, *columns: str, scale: str = "sf0.001") -> list[tuple]:
    """Read the given columns of a sample table as row tuples."""
    table = pq.read_table(
        f"{get_sample_dir(scale)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values()))


def assert_matches_corpus_sql(
    result_df: DataFrame, sql: str, data_dir: str, table_name: str = "documents"
) -> None:
    """Assert that a DataFrame matches a DuckDB query on the columns the query returns."""
    connection = duckdb.connect()
    connection.sql(
        f"CREATE VIEW {table_name} AS FROM read_parquet('{data_dir}/{table_name}.parquet')"
    )
    expected = connection.sql(sql)
    assert_rows_equal(result_df.select(expected.columns), expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}

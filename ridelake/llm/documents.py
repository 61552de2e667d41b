"""Column expressions and row filters shared by the document operators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    lit,
    make_valid_utf8,
    struct,
    to_json,
    xxhash64,
)

from ridelake.operators.skew import MAX_BROADCAST_ROWS, get_row_limit
from ridelake.workspace import pin


def sanitise_text(text: Column | str) -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def select_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Select only ``doc_id`` and a non-null ``text``, to avoid column name collisions."""
    return docs.select(
        col(id_col).cast("long").alias("doc_id"), sanitise_text(text_col).alias("text")
    )


def build_tiebreak_key(docs: DataFrame, text_col: str) -> Column:
    """Serialise the non-text fields of the ``row`` struct to JSON, to break ties for any column type."""
    other_cols = [
        col("row")[name].alias(name) for name in docs.columns if name != text_col
    ]
    return to_json(struct(*other_cols))


def get_first_row_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row per group. If a shuffle is needed, each task sends only its local first rows."""
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter("place = 1").drop("place")


def filter_kept_rows(
    docs: DataFrame, results: DataFrame, id_col: str, text_col: str
) -> DataFrame:
    """Return the rows of ``docs`` flagged as ``kept`` in ``results``, preserving all columns.

    ``results`` has one row per input row, keyed by ``doc_id`` and ``text_hash``. The hash distinguishes
    texts that share an id. Rows with the same id and text are deduplicated, keeping the first when
    ordered by the remaining columns.

    If the keys of the dropped and duplicated rows fit within the broadcast limit, they are broadcast
    and the other rows are not shuffled. Otherwise all rows are shuffled once.
    """
    key_stats = results.groupBy(_build_row_key(col("doc_id"), col("text_hash"))).agg(
        bool_or("kept").alias("kept"), count("*").alias("copies")
    )
    affected_keys = pin(key_stats.filter("NOT kept OR copies > 1").drop("copies"))
    n_affected, n_duplicated = affected_keys.agg(count("*"), count_if("kept")).first()
    row_key = _build_row_key(
        col(id_col).cast("long"), xxhash64(sanitise_text(text_col))
    )
    keyed = docs.select(row_key, struct("*").alias("row"))
    order_by = [build_tiebreak_key(docs, text_col)]
    if n_affected > get_row_limit(docs, MAX_BROADCAST_ROWS):
        # An outer join reuses the window's shuffle. An anti join would be pushed below it and add another.
        flagged = get_first_row_per_group(keyed, ["identity"], order_by).join(
            affected_keys, "identity", "left"
        )
        return flagged.filter("kept IS NOT FALSE").select("row.*")
    deduplicated = keyed.join(broadcast(affected_keys), "identity", "anti")
    if n_duplicated:
        duplicates = keyed.join(
            broadcast(affected_keys.filter("kept")), "identity", "semi"
        )
        deduplicated = deduplicated.union(
            get_first_row_per_group(duplicates, ["identity"], order_by)
        )
    return deduplicated.select("row.*")


def _build_row_key(doc_id: Column, text_hash: Column) -> Column:
    return concat_ws(":", doc_id, text_hash).alias("identity")

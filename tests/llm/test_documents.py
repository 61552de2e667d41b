"""Tests for filtering full document rows by their keep/drop flags."""

import pytest

from ridelake.llm.documents import filter_kept_rows
from ridelake.operators.skew import MAX_BROADCAST_ROWS
from tests.llm.support import get_physical_plan
from tests.support import assert_rows_equal, settings

DOCUMENT_SCHEMA = "doc_id long, text string, kept string"


def filter_out_b(docs_df):
    flags_df = docs_df.selectExpr(
        "doc_id", "xxhash64(ifnull(text, '')) AS text_hash", "NOT text <=> 'b' AS kept"
    )
    return filter_kept_rows(docs_df, flags_df, "doc_id", "text")


@pytest.mark.parametrize(("limit", "shuffles"), [(100, 1), (0, 2)])
def test_broadcast_and_shuffle_plans_return_same_rows(spark, limit, shuffles):
    expected_rows = [
        (1, "a", "x"),
        (2, "a", "first"),
        (None, None, None),
        (None, "c", "x"),
    ]
    dropped_rows = [
        (1, "b", "x"),
        (2, "a", "second"),
        (3, "b", "x"),
        (3, "b", "x"),
        (None, None, None),
    ]
    with settings(
        spark, {MAX_BROADCAST_ROWS: limit, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        filtered_df = filter_out_b(
            spark.createDataFrame([*dropped_rows, *expected_rows], DOCUMENT_SCHEMA)
        )
        assert get_physical_plan(filtered_df).count(" Exchange ") == shuffles
        assert_rows_equal(filtered_df, expected_rows)


def test_dropping_few_rows_avoids_shuffle(spark):
    filtered_df = filter_out_b(
        spark.createDataFrame([(1, "a", "x"), (2, "b", "x")], DOCUMENT_SCHEMA)
    )
    assert " Exchange " not in get_physical_plan(filtered_df)
    assert_rows_equal(filtered_df, [(1, "a", "x")])

"""End-to-end pipeline tests on a synthetic corpus with low-quality text, duplicates and a fake email address."""

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import expr

import corpus_pipeline
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    to_arrow_table,
    frame,
    generate_text,
    write_corpus,
)
from tests.support import assert_rows_equal, collect_rows

LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "quality": pa.int32()})


def test_pipeline_applies_all_stages(spark, tmp_path, tokenizer):
    clean_docs = {seed: generate_text(seed, 120) for seed in range(60)}
    low_quality_docs = {
        seed: generate_text(seed).upper().replace(" ", "!! ")
        for seed in range(100, 130)
    }
    duplicate_and_pii_docs = {
        200: clean_docs[1].replace(" ", "  "),
        201: f"{clean_docs[2]} Tari.",
        202: f"{generate_text(202)} Ta sam [at] example.com",
    }
    labels = [
        (doc_id, int(doc_id in clean_docs))
        for doc_id in [*clean_docs, *low_quality_docs]
        if doc_id % 5
    ]
    documents = to_arrow_table(
        {**clean_docs, **low_quality_docs, **duplicate_and_pii_docs}.items(),
        DOCUMENT_SCHEMA.append(pa.field("n_chars", pa.int64())),
    )
    chunks_df = corpus_pipeline.run(
        spark,
        write_corpus(
            tmp_path, documents=documents, labels=to_arrow_table(labels, LABEL_SCHEMA)
        ),
    )
    token_ids_by_doc = {}
    for doc_id, _, chunk in sorted(
        collect_rows(chunks_df.select("doc_id", "start", "ids"))
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(chunk, "<u4").tolist()
        )
    decoded_docs = {
        doc_id: tokenizer.decode(tokens[:-1])
        for doc_id, tokens in token_ids_by_doc.items()
    }
    assert decoded_docs == {**clean_docs, 202: f"{generate_text(202)} Ta [EMAIL]"}


def test_stages_handle_edge_case_rows_and_preserve_schema(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, labels=to_arrow_table([(None, 1), (5, None)], LABEL_SCHEMA)
    )
    invalid_utf8 = expr("if(doc_id = 4, string(X'61FF62'), text)")
    docs_df = input_df = frame(spark, EDGE_CASE_ROWS).withColumn("text", invalid_utf8)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
    expected_rows = set(EDGE_CASE_ROWS) - {(2, ""), (None, None)}
    assert_rows_equal(
        docs_df.filter("start = 0").select("doc_id"), [row[:1] for row in expected_rows]
    )


def test_empty_tables(spark, tmp_path):
    data_dir = write_corpus(
        tmp_path, documents=to_arrow_table([]), labels=to_arrow_table([], LABEL_SCHEMA)
    )
    assert collect_rows(corpus_pipeline.run(spark, data_dir)) == []

"""End-to-end tests for the five pipeline stages, using a synthetic credential and benchmark item."""

import numpy as np
import pytest

import corpus_pipeline
from coursewatch.llm.dataset import TABLE_SCHEMAS
from coursewatch.sources.dataset import table_path
from tests.llm.brute_force import encode_token_ids
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    make_near_duplicate,
    generate_text,
)
from tests.support import assert_rows_equal, stopping_before, write_rows

ITEM = generate_text(25, seed=900)
CLEAN_DOCS = {n: generate_text(80, seed=n) for n in range(100, 200)}
INJECTED_DOCS = {
    1: None,
    2: generate_text(80, seed=2).replace(" ", "$$$ "),
    201: CLEAN_DOCS[100],
    202: make_near_duplicate(CLEAN_DOCS[101], 1, seed=1),
    203: f"{generate_text(300, seed=3)} {ITEM}",
    204: f"{generate_text(80, seed=4)} password=madeUp123",
}


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = str(tmp_path_factory.mktemp("corpus"))
    tables = {
        "documents": [
            (doc_id, text, "en", None, text and len(text))
            for doc_id, text in (CLEAN_DOCS | INJECTED_DOCS).items()
        ],
        "labels": [(2, 0, 0), *((doc_id, 1, None) for doc_id in CLEAN_DOCS)],
        "benchmark": [(1, ITEM)],
    }
    for name, rows in tables.items():
        write_rows(table_path(corpus_dir, name), TABLE_SCHEMAS[name], rows)
    return corpus_dir


def test_resumed_pipeline_applies_every_stage(spark, data_dir, output):
    with stopping_before("decontamination"):
        corpus_pipeline.run(spark, data_dir, output_dir=output.path)
    pieces_pdf = corpus_pipeline.run(spark, data_dir, output_dir=output.path).toPandas()

    injected_ids_by_stage = [(201, 202, 203, 204), (203, 204), (204,), (204,)]
    for (stage_name, _), remaining_ids in zip(
        corpus_pipeline.STAGES, injected_ids_by_stage
    ):
        stage_df = spark.read.parquet((output / stage_name).path)
        assert stage_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        valid_length_df = stage_df.where("n_chars = length(text)").select("doc_id")
        assert_rows_equal(valid_length_df, zip([*CLEAN_DOCS, *remaining_ids]))

    packed_by_doc = pieces_pdf.sort_values("start").groupby("doc_id").ids.agg(b"".join)
    expected_texts = CLEAN_DOCS | {
        204: f"{generate_text(80, seed=4)} password=[ASSIGN]"
    }
    assert {
        doc_id: np.frombuffer(token_bytes, "<u4").tolist()
        for doc_id, token_bytes in packed_by_doc.items()
    } == {
        doc_id: encode_token_ids("byte_bpe_50k.json", text, 0)
        for doc_id, text in expected_texts.items()
    }


@pytest.mark.parametrize(("number", "rows_left"), [(0, 6), (1, 11), (2, 12), (3, 12)])
def test_stage_preserves_schema_and_values_of_edge_case_rows(
    spark, data_dir, number, rows_left
):
    docs_df = documents(spark, EDGE_CASE_ROWS, lang=None)
    stage_df = corpus_pipeline.STAGES[number][1](spark, docs_df, data_dir)
    rows = stage_df.collect()
    assert stage_df.dtypes == docs_df.dtypes
    assert len(rows) == rows_left and set(rows) <= set(docs_df.collect())


def test_empty_tables_yield_no_sequences(spark, tmp_path):
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(table_path(str(tmp_path), name), schema, [])
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()

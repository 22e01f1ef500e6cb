"""The low-quality documents, benchmark item and credential in these tests are synthetic."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from kinwatch.llm.corpus import DOCUMENTS
from tests.compare import assert_same_rows, index_by_key
from tests.llm.corpora import (
    make_documents,
    replace_words,
    get_executed_plan,
    make_text,
)

BENCHMARK_ITEM = make_text(30, -1)
CLEAN_DOCS = {n: make_text(80, n + 2) for n in range(100)}
LOW_QUALITY_DOCS = {n: make_text(80, n).replace(" ", " ### ") for n in range(200, 240)}
INJECTED_DOCS = {
    300: CLEAN_DOCS[7],
    301: replace_words(CLEAN_DOCS[8], [40]),
    302: f"{make_text(90, 302)} {replace_words(BENCHMARK_ITEM, [5, 15, 25])}",
    303: f"{make_text(80, 303)} password=made-up-for-a-test end",
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = CLEAN_DOCS | LOW_QUALITY_DOCS | INJECTED_DOCS
    tables = {
        "documents": {
            "doc_id": list(texts),
            "text": list(texts.values()),
            "lang": ["en"] * len(texts),
            "source": pa.nulls(len(texts), pa.string()),
            "n_chars": [len(text) for text in texts.values()],
        },
        "labels": {
            "doc_id": [*range(60), *range(200, 225)],
            "quality": pa.array([1] * 60 + [0] * 25, pa.int32()),
        },
        "benchmark": {"item_id": [1], "text": [BENCHMARK_ITEM]},
    }
    for name, columns in tables.items():
        pq.write_table(pa.table(columns), corpus_dir / f"{name}.parquet")
    return str(corpus_dir)


def test_pipeline_catches_injected_cases_and_keeps_clean_documents(
    spark, data_dir, tokenizer
):
    encoded = index_by_key(corpus_pipeline.run(spark, data_dir), "doc_id")
    decoded = {
        doc_id: tokenizer.decode(np.frombuffer(row["token_ids"], "<u4").tolist())
        for doc_id, row in encoded.items()
    }
    assert decoded == CLEAN_DOCS | {303: f"{make_text(80, 303)} password=[SECRET] end"}
    assert all(row["round_trips"] for row in encoded.values())


def test_redaction_updates_only_text_and_length(spark, data_dir):
    docs_df = DOCUMENTS.read(spark, data_dir)
    (redacted_row,) = (
        corpus_pipeline.redact_secrets(spark, docs_df, data_dir)
        .exceptAll(docs_df)
        .collect()
    )
    assert redacted_row == (
        303,
        redacted_row["text"],
        "en",
        None,
        len(redacted_row["text"]),
    )


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.keep_good_quality, corpus_pipeline.encode_texts]
)
def test_row_level_stages_use_no_joins(shuffling_spark, data_dir, stage):
    result_df = stage(
        shuffling_spark, DOCUMENTS.read(shuffling_spark, data_dir), data_dir
    )
    assert "Join" not in get_executed_plan(result_df)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stages_handle_edge_case_rows_and_empty_input(spark, data_dir, stage):
    expected_rows = [
        (1001, None),
        (1002, ""),
        (1003, make_text(50_000, 0)),
        (1004, "twice"),
    ]
    docs_df = make_documents(
        spark,
        [*expected_rows, (1004, "twice"), (1004, "a lesser text"), (None, "no id")],
    )
    result_df = stage(spark, docs_df, data_dir)
    expected_df = make_documents(spark, expected_rows)
    if stage is corpus_pipeline.encode_texts:
        result_df = result_df.filter("round_trips").select("doc_id")
        expected_df = expected_df.select("doc_id")
    assert result_df.dtypes == expected_df.dtypes
    assert_same_rows(result_df.collect(), expected_df.collect())
    assert stage(spark, make_documents(spark, []), data_dir).collect() == []

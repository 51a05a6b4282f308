"""End-to-end tests for the corpus pipeline."""

import pytest

import corpus_pipeline
from pumphouse.sources.inputs import read_table
from pumphouse.sources.scratch import materialise
from tests.llm.support import random_text, with_colliding_columns
from tests.support import rows, write_table

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"
BENCHMARK_ITEM = random_text(25, "item")


@pytest.fixture
def data(tmp_path):
    def write_inputs(documents):
        write_table(tmp_path / "documents.parquet", SCHEMA, documents)
        write_table(
            tmp_path / "benchmark.parquet",
            "item_id bigint, text string",
            [(1, BENCHMARK_ITEM)],
        )
        return str(tmp_path)

    return write_inputs


def test_each_stage_is_applied_and_preserves_schema(spark, data):
    clean_texts = {n: random_text(150, n) for n in range(30)} | {
        30: random_text(20_000, "long")
    }
    # The email address is synthetic test data.
    dirty_texts = {
        31: f"{random_text(50, 31)} ann@example.org",
        32: None,
        33: "",
        34: clean_texts[0] + " more",
        35: f"{random_text(50, 35)} {BENCHMARK_ITEM}",
    }
    records = [
        (n, text, "en" if n % 5 else None)
        for n, text in (clean_texts | dirty_texts).items()
    ]
    input_dir = data([*records, records[1]])
    docs_df = with_colliding_columns(read_table(spark, input_dir, "documents"))
    expected_dtypes, dropped_ids = docs_df.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == expected_dtypes
        previous_df = docs_df
        docs_df = materialise(stage(spark, docs_df, input_dir), "stage")
        dropped_ids.append(
            rows(previous_df.select("doc_id").exceptAll(docs_df.select("doc_id")))
        )
    assert dropped_ids == [[(32,), (33,)], [(1,), (34,)], [(35,)], [], []]
    assert dict(rows(docs_df, "doc_id", "text")) == clean_texts | {
        31: f"{random_text(50, 31)} [EMAIL]"
    }


def test_pipeline_handles_empty_corpus(spark, data):
    encoded_df = corpus_pipeline.run(spark, data([]))
    assert (encoded_df.columns, rows(encoded_df)) == (
        ["doc_id", "n_tokens", "token_ids", "text"],
        [],
    )

"""Integration tests for the corpus pipeline, running each stage on the previous stage's output."""

from itertools import pairwise

import pytest

import corpus_pipeline
from tests.llm.support import count_rows, table
from yearbook.llm.tables import SCHEMAS, read_table
from yearbook.llm.token_files import read_token_files
from yearbook.plans.scratch import materialize


@pytest.fixture(scope="module")
def outputs(spark, data_dir):
    stage_outputs = {"input": read_table(spark, data_dir, "documents")}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = materialize(
            stage(spark, [*stage_outputs.values()][-1], data_dir), name
        )
    return stage_outputs


def test_filter_stages_preserve_schema_and_return_subset_of_input(outputs):
    *doc_dfs, tokens_df = outputs.values()
    for input_df, output_df in pairwise(doc_dfs):
        assert output_df.dtypes == input_df.dtypes
        assert output_df.count() and count_rows(output_df) < count_rows(input_df)
    assert count_rows(tokens_df, "doc_id") == count_rows(doc_dfs[-1], "doc_id")


def test_stages_remove_low_quality_duplicate_and_contaminated_documents(
    spark, data_dir, outputs
):
    labels_df = read_table(spark, data_dir, "labels")
    before, after = (
        count_rows(outputs[name].join(labels_df, "doc_id"), "quality")
        for name in ("input", "quality")
    )
    assert after[(0,)] <= 0.02 * before[(0,)] and after[(1,)] >= 0.99 * before[(1,)]
    assert max(count_rows(outputs["quality"], "text").values()) > 1
    assert max(count_rows(outputs["near_duplicates"], "text").values()) == 1

    benchmark_items = [
        row.text for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    expected = {
        row
        for row in count_rows(outputs["near_duplicates"], "text")
        if not any(item in row[0] for item in benchmark_items)
    }
    assert set(count_rows(outputs["decontamination"], "text")) == expected


def test_full_run_matches_stage_by_stage_output(spark, data_dir, outputs, tmp_path):
    assert count_rows(corpus_pipeline.run(spark, data_dir, tmp_path)) == count_rows(
        outputs["tokens"]
    )
    assert (
        read_token_files(spark, tmp_path / "tokens").count()
        == outputs["tokens"].count()
    )


@pytest.mark.parametrize("has_rows", [True, False], ids=["odd rows", "no rows"])
def test_stages_handle_edge_case_rows_and_empty_input(spark, tmp_path, has_rows):
    for name in ("labels", "benchmark"):
        table(spark, SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    texts = [
        None,
        "",
        "twice",
        "twice",
        "longwinded " * 200_000,
        *(f"text {i}" for i in range(20)),
    ]
    rows = 2 * [
        (None,) * 5,
        *((doc_id, text, None, "a", None) for doc_id, text in enumerate(texts)),
    ]
    docs = table(
        spark,
        SCHEMAS["documents"],
        rows * has_rows,
        clashing=["row", "topic", "n_tokens", "selected"],
    )
    *filter_stages, (_, write_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df = docs
        docs = materialize(stage(spark, docs, tmp_path), name)
        assert docs.dtypes == input_df.dtypes and count_rows(docs) <= count_rows(
            input_df
        )
    assert count_rows(write_stage(spark, docs, tmp_path), "doc_id") == count_rows(
        docs, "doc_id"
    )
    assert docs.isEmpty() != has_rows

"""Test the five pipeline stages end to end and in isolation. The insults and AWS key are synthetic."""

import pytest

import corpus_pipeline
from pulsecard.llm import pieces
from pulsecard.sources.schemas import create_inline_table
from tests.llm.corpus import EDGE_CASE_IDS, column, make_documents, generate_text

CLEAN_TEXTS = [generate_text(80, seed) for seed in range(100, 160)]
BENCHMARK_ITEM = generate_text(25, seed=7)
FAKE_AWS_KEY = "AKIA" + "Q7WZ3LMN5RTV2XKB"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    toxic_texts = [f"{generate_text(80, seed)} you dimwit" for seed in range(200, 220)]
    texts_to_drop = [
        CLEAN_TEXTS[0],
        CLEAN_TEXTS[1].replace(" ", "\n"),
        f"{generate_text(50, seed=8)} {BENCHMARK_ITEM}",
        *toxic_texts,
    ]
    labels = [(doc_id, int(doc_id > 60)) for doc_id in (*range(50), *range(64, 80))]
    tables = {
        "documents": make_documents(
            spark,
            [
                *CLEAN_TEXTS,
                f"{generate_text(50, seed=9)} {FAKE_AWS_KEY}",
                *texts_to_drop,
            ],
        ),
        "labels": create_inline_table(
            spark, labels, {"doc_id": "bigint", "toxic": "int"}
        ),
        "benchmark": create_inline_table(
            spark, [(0, BENCHMARK_ITEM)], {"item_id": "bigint", "text": "string"}
        ),
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{path}/{name}.parquet")
    return str(path)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, folder):
    decoded = pieces.decode("token_ids", pieces.Vocabulary.load())
    texts = column(
        corpus_pipeline.run(spark, folder).withColumn("text", decoded), "text"
    )
    assert texts == [*CLEAN_TEXTS, f"{generate_text(50, seed=9)} [API_KEY]"]


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, odd_docs, no_docs, name
):
    stage = dict(corpus_pipeline.STAGES)[name]
    result = stage(spark, odd_docs, folder)
    is_dedup_stage = stage is corpus_pipeline.remove_near_duplicates
    assert column(result, "doc_id") == (
        [1, 4, 5, 5, 6, 7, 8, None] if is_dedup_stage else EDGE_CASE_IDS
    )
    if stage is not corpus_pipeline.encode:
        assert result.dtypes == odd_docs.dtypes
        assert set(column(result, "text")) <= set(column(odd_docs, "text"))
    assert stage(spark, no_docs, folder).isEmpty()

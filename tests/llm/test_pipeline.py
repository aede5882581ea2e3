"""End-to-end pipeline tests using synthetic documents, toxic terms and benchmark items."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from stallwise.operators.small import create_local_dataframe
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.corpora import corpus, edge_case_rows, generate_text

BENCHMARK_ITEM = generate_text(777, 25)


@pytest.fixture
def folder(spark, tmp_path):
    label_rows = [(n, int(n % 10 == 0)) for n in range(200)]
    create_local_dataframe(spark, label_rows, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    benchmark = create_local_dataframe(
        spark, [(1, BENCHMARK_ITEM)], "item_id long, text string"
    )
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_pipeline_resumes(
    spark, folder, monkeypatch
):
    clean = [
        (n, generate_text(n, 90), "rare" if n % 7 == 0 else "usual")
        for n in range(260)
        if n % 10
    ]
    toxic = [(n, f"{generate_text(n, 90)} grobnak", "usual") for n in range(0, 260, 10)]
    duplicates = [
        (300, generate_text(1, 90), "usual"),
        (301, generate_text(2, 88), "rare"),
    ]
    contaminated = [
        (400, f"{generate_text(400, 50)} {BENCHMARK_ITEM.upper()}", "usual")
    ]
    edge_cases = [(*row, None) for row in edge_case_rows()]
    docs = corpus(spark, clean + toxic + duplicates + contaminated + edge_cases)
    docs.write.parquet(f"{folder}/documents.parquet")
    encoded = collect_rows(corpus_pipeline.run(spark, folder, f"{folder}/work"))

    def read_stage_output(stage):
        output = spark.read.parquet(f"{folder}/work/{stage}").drop("commit")
        assert output.columns == docs.columns
        return collect_rows(output.select("doc_id", "text", "source"))

    deduped_edge_cases = list(set(edge_cases) - {(9006, generate_text(9006, 20), None)})
    assert_same_rows(
        read_stage_output("toxicity"), clean + duplicates + contaminated + edge_cases
    )
    assert_same_rows(
        read_stage_output("jaccard_join"), clean + contaminated + deduped_edge_cases
    )
    assert_same_rows(read_stage_output("decontamination"), clean + deduped_edge_cases)
    mixed = read_stage_output("source_mixing")
    assert set(mixed) <= set(clean + deduped_edge_cases)
    assert (
        Counter(row[2] for row in mixed)["rare"]
        > 2 * Counter(row[2] for row in clean)["rare"]
    )
    assert Counter(row[0] for row in encoded) == Counter(row[0] for row in mixed)

    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [(n, None) for n, _ in corpus_pipeline.STAGES]
    )
    assert_same_rows(corpus_pipeline.run(spark, folder, f"{folder}/work"), encoded)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_returns_no_rows_for_empty_corpus(spark, folder, stage):
    assert stage(spark, corpus(spark, []), folder).collect() == []

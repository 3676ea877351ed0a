from __future__ import annotations

import pytest

import corpus_pipeline
from tests.helpers import collect_multiset
from tests.llm.corpora import (
    by_id,
    make_corpus,
    make_edge_case_rows,
    with_conflicting_columns,
)

STAGE_NAMES = [name for name, _ in corpus_pipeline.STAGES]


def test_each_stage_processes_previous_stage_output(spark, sample_tables, tmp_path):
    result = corpus_pipeline.run(spark, sample_tables, str(tmp_path))
    docs, labels_df, benchmark_df = (
        spark.read.parquet(f"{sample_tables}/{name}.parquet")
        for name in ("documents", "labels", "benchmark")
    )
    stage_dfs = [spark.read.parquet(f"{tmp_path}/{name}") for name in STAGE_NAMES[:-1]]
    assert all(stage_df.dtypes == docs.dtypes for stage_df in stage_dfs)
    non_toxic, deduplicated, decontaminated, mixed = map(by_id, stage_dfs)
    assert (
        by_id(docs).keys()
        > non_toxic.keys()
        > deduplicated.keys()
        > decontaminated.keys()
        > mixed.keys()
    )

    label_matches = [
        (row.doc_id in non_toxic) == (row.toxic == 0) for row in labels_df.collect()
    ]
    assert sum(label_matches) > 0.97 * len(label_matches)
    assert (
        len({row.text for row in deduplicated.values()})
        == len(deduplicated)
        > 0.8 * len(non_toxic)
    )
    assert not any(
        item.text in row.text
        for item in benchmark_df.collect()
        for row in decontaminated.values()
    )
    assert stage_dfs[-1].count() == pytest.approx(len(decontaminated), rel=0.15)
    assert collect_multiset(result.select(docs.columns)) == collect_multiset(
        stage_dfs[-1]
    )


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_all_stages_handle_edge_cases_and_empty_table(spark, tmp_path, rows):
    tables = {
        "documents": with_conflicting_columns(
            make_corpus(spark, rows), "score", "copy", "leaks", "original", "place"
        ),
        "labels": spark.createDataFrame(
            [(4, 0), (None, 1), (5, None)], "doc_id long, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(1, None), (None, "")], "item_id long, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    result = corpus_pipeline.run(spark, str(tmp_path), f"{tmp_path}/out")

    assert result.columns == [*tables["documents"].columns, "shard", "depth", "n_bytes"]
    decontaminated = collect_multiset(
        spark.read.parquet(f"{tmp_path}/out/decontamination")
    )
    assert decontaminated == {
        row: 1 for row in collect_multiset(tables["documents"]) if row[0] != 2
    }
    assert {row[:-3] for row in collect_multiset(result)} <= decontaminated.keys()

import pytest

import corpus_pipeline
from newsloom.llm.recipe import read_table
from newsloom.sources.workspace import materialize
from tests.llm.support import EDGE_CASE_ROWS, frame, prose, run_sql
from tests.llm.test_simhash import components, fingerprint
from tests.support import collect_sorted_tuples

FILTER_STAGES = [stage for _, stage in corpus_pipeline.STAGES[:-1]]


def test_pipeline_filters_at_each_stage_and_encodes_remaining_docs(spark, sample_dir):
    docs_df = read_table(spark, sample_dir, "documents")
    stage_outputs = []
    for stage in FILTER_STAGES:
        input_df = docs_df
        docs_df = materialize(stage(spark, docs_df, sample_dir), "stage")
        assert (
            docs_df.dtypes == input_df.dtypes and docs_df.exceptAll(input_df).isEmpty()
        )
        stage_outputs.append(dict(collect_sorted_tuples(docs_df, "doc_id", "text")))
    high_quality, deduped, decontaminated, mixed = stage_outputs

    labels = run_sql(sample_dir, "FROM labels")
    assert sum(
        (row["doc_id"] in high_quality) != row["quality"] for row in labels
    ) <= 0.01 * len(labels)
    groups = components(
        {doc_id: fingerprint(text) for doc_id, text in high_quality.items()}
    )
    assert deduped.keys() == set(groups.values()) < high_quality.keys()
    items = [row["text"] for row in run_sql(sample_dir, "FROM benchmark")]
    assert decontaminated == {
        n: text for n, text in deduped.items() if not any(i in text for i in items)
    }
    assert 0.3 * len(decontaminated) < len(mixed) < len(decontaminated) < len(deduped)
    assert collect_sorted_tuples(corpus_pipeline.run(spark, sample_dir), "doc_id") == [
        (n,) for n in mixed
    ]


@pytest.mark.parametrize(
    "rows", [[], [*EDGE_CASE_ROWS * 2, (None, "no id"), (9, prose(50_000), "en")]]
)
def test_all_stages_handle_edge_cases_and_empty_input(spark, sample_dir, rows):
    docs_df = frame(spark, rows)
    for stage in FILTER_STAGES:
        filtered_df = stage(spark, docs_df, sample_dir)
        assert filtered_df.dtypes == docs_df.dtypes
        assert set(filtered_df.collect()) <= set(docs_df.collect())
    assert corpus_pipeline.write_token_ids(spark, docs_df, sample_dir).count() == len(
        rows
    )

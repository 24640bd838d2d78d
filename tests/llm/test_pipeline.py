"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib

import pytest

import corpus_pipeline
from quickhook.llm import queries
from tests.llm.corpus import EDGE_CASE_ROWS, to_multiset
from tests.support import column, create_dataframe, run_cases_concurrently

STAGES = dict(corpus_pipeline.STAGES)


@pytest.fixture(scope="module")
def staged(spark, odd, tmp_path_factory):
    """Run each stage on edge-case and empty inputs, using a corpus with sparse, null and duplicate labels."""
    corpus_dir = str(tmp_path_factory.mktemp("odd-corpus"))
    docs_df = odd.selectExpr("*", "IF(doc_id > 9, 'en', NULL) AS lang")
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    labels = [
        (10, 1, 0),
        (10, 1, 0),
        (11, None, None),
        (None, 1, 1),
        (2, 1, 0),
        (37, 1, 0),
    ]
    create_dataframe(
        spark, labels, doc_id="bigint", quality="int", toxic="int"
    ).write.parquet(f"{corpus_dir}/labels.parquet")

    def run_stage(name):
        return [
            STAGES[name](spark, input_df, corpus_dir).toArrow()
            for input_df in (docs_df, docs_df.where("doc_id > 999"))
        ]

    return docs_df.columns, run_cases_concurrently(run_stage, list(STAGES))


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_and_empty_inputs(staged, name):
    input_columns, results = staged
    edge_case_output, empty_output = results[name].result()
    assert (
        empty_output.num_rows == 0
        and empty_output.column_names == edge_case_output.column_names
    )
    assert name == "byte_bpe" or edge_case_output.column_names == input_columns
    assert (edge_case_output.num_rows < len(EDGE_CASE_ROWS)) == name.endswith("dedup")


def test_pipeline_applies_every_stage_to_sample_corpus(spark, corpus_folder):
    docs_df = spark.read.parquet(f"{corpus_folder}/documents.parquet")
    labels_df = spark.read.parquet(f"{corpus_folder}/labels.parquet")
    output_pdf = (
        corpus_pipeline.run(spark, corpus_folder)
        .join(docs_df, "doc_id")
        .join(labels_df, "doc_id", "left")
        .toPandas()
    )
    assert 0.3 * docs_df.count() < len(output_pdf) == output_pdf.text.nunique()
    assert output_pdf.decoded_sha256.tolist() == [
        hashlib.sha256(text.encode()).hexdigest() for text in output_pdf.text
    ]
    assert output_pdf.toxic.mean() < 0.02 and output_pdf.quality.mean() > 0.9
    word_counts = output_pdf.text.str.split().str.len()
    assert word_counts[
        output_pdf.lang == "en"
    ].sum() / word_counts.sum() == pytest.approx(queries.DOMAIN_WEIGHTS["en"], abs=0.07)
    groups_df = queries.near_duplicate_groups(spark, corpus_folder)
    assert (
        max(
            to_multiset(
                groups_df.where(
                    groups_df.doc_id.isin(output_pdf.doc_id.tolist())
                ).select("component_id")
            ).values()
        )
        == 1
    )


def test_mixing_report_matches_domain_weights(spark, corpus_folder):
    rates_df = queries.mixing_rates(spark, corpus_folder)
    expected_tokens_df = rates_df.selectExpr(
        "posexplode(transform(posterior, chance -> chance * n_tokens * rate))"
    )
    _, *domain_tokens = column(
        expected_tokens_df.groupBy("pos").sum("col"), "sum(col)", "pos"
    )
    assert [
        n_tokens / sum(domain_tokens) for n_tokens in domain_tokens
    ] == pytest.approx(list(queries.DOMAIN_WEIGHTS.values()), abs=1e-3)

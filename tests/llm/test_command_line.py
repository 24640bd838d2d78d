"""Tests for the corpus report CLI, using the shared test SparkSession."""

from quickhook.llm import __main__ as command_line
from tests.llm.corpus import create_documents_df
from tests.support import column


def test_saves_report_as_parquet(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda _: spark)
    create_documents_df(spark, [(1, "a b"), (2, "ab")]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    command_line.main(
        [
            "exact_duplicate_groups",
            "--corpus",
            str(tmp_path),
            "--save",
            f"{tmp_path}/groups",
        ]
    )
    assert column(spark.read.parquet(f"{tmp_path}/groups"), "kept", "doc_id") == [
        True,
        False,
    ]

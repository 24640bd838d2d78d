"""Shared fixtures for the corpus tests."""

import os
from pathlib import Path

import duckdb
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, create_documents_df


@pytest.fixture(scope="session")
def odd(spark):
    """Edge-case documents: nulls, empty and very long texts, ties, duplicate rows and IDs, colliding column names."""
    return create_documents_df(spark, EDGE_CASE_ROWS)


@pytest.fixture(scope="session")
def nothing(spark):
    return create_documents_df(spark, [])


@pytest.fixture(params=["small plans", "large plans"])
def any_plan(request):
    if request.param == "large plans":
        request.getfixturevalue("as_if_large")


@pytest.fixture(scope="session")
def corpus_folder():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


@pytest.fixture(scope="session")
def corpus_sql(corpus_folder):
    connection = duckdb.connect()
    for table in ("documents", "labels", "pages"):
        connection.execute(
            f"CREATE VIEW {table} AS FROM '{corpus_folder}/{table}.parquet'"
        )
    return lambda query: connection.sql(query).to_arrow_table()

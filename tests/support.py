"""Helpers for building small inputs and comparing results."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quickhook.operators.lookup import BROADCAST_ROWS_SETTING
from quickhook.operators.skew import BLOCK_ROWS_SETTING
from quickhook.plans.definitions import steps
from quickhook.sources.schemas import FEED_SCHEMAS
from quickhook.sources.scratch import create_small_dataframe

# Force the large-data query plans on small inputs: split hot keys, use many blocks and disable broadcasts.
LARGE_DATA_SETTINGS = {
    BLOCK_ROWS_SETTING: 100,
    BROADCAST_ROWS_SETTING: 0,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


class DuckDbFeeds:
    """DuckDB views over a directory of Parquet feeds, with an optional filter predicate on the pitches feed."""

    def __init__(self, folder, pitches="true"):
        self._connection = duckdb.connect(config={"threads": 4})
        self._computed = set()
        for feed in FEED_SCHEMAS:
            query = f"FROM '{folder}/{feed}.parquet' WHERE {pitches if feed == 'pitches' else 'true'}"
            self._connection.execute(f"CREATE VIEW {feed} AS {query}")

    def __call__(self, statement):
        return self._connection.sql(statement).to_arrow_table()

    def defined(self, name):
        """Return the result of the named SQL definition, materializing each step only once."""
        if name not in self._computed:
            for step, query in steps(name).items():
                self._connection.execute(
                    f"CREATE TABLE IF NOT EXISTS {step} AS {query}"
                )
                self._computed.add(step)
        return self(f"FROM {name}")

    def given(self, name, table):
        """Override the definition `name` with an Arrow table for downstream definitions to read."""
        self._connection.from_arrow(table).create(name)
        return self


def create_dataframe(spark, rows, **schema):
    """Create a DataFrame from tuples, with column names and types passed as keyword arguments."""
    return create_small_dataframe(spark, rows, schema)


def column(df, name, *order):
    """Collect a column's values into a list, optionally sorted by the `order` columns."""
    return [row[name] for row in (df.orderBy(*order) if order else df).collect()]


def assert_same_rows(actual, expected, tolerance=1e-9):
    """Assert equal columns, types and rows, ignoring row order. Floats may differ by `tolerance`; nulls must match."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(actual.schema, key=lambda f: pa.types.is_floating(f.type))
    ]
    for name, actual_col, expected_col in zip(
        actual.column_names,
        actual.sort_by(sort_keys).columns,
        expected.sort_by(sort_keys).columns,
    ):
        if pa.types.is_timestamp(actual_col.type):
            actual_col = actual_col.cast(pa.int64())
            expected_col = expected_col.cast(pa.int64())
        assert actual_col.type == expected_col.type, name
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(expected_col.is_null()), name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                tolerance,
                tolerance,
                err_msg=name,
            )
        else:
            assert actual_col.to_pylist() == expected_col.to_pylist(), name


def get_physical_plan(df):
    """Return the DataFrame's physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def record_calls(func, calls):
    """Wrap `func` so that each call's arguments and result are appended to `calls`."""

    def wrapper(*args):
        calls.append((args, result := func(*args)))
        return result

    return wrapper


def run_cases_concurrently(run_case, cases):
    """Return a completed future of `run_case(case)` per case. One query on small feeds leaves Spark mostly idle."""
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, case) for case in reversed(cases)}


def get_selected_param_values(request, param_name):
    """Return the values of `param_name` across the selected tests that use the requesting fixture."""
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    return [test.callspec.params[param_name] for test in tests]


def get_data_file_mtimes(folder):
    """Map each data file under `folder` to its modification time."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("part-*")}


@contextmanager
def unreadable(folder):
    """Temporarily corrupt the data files under `folder` so that any attempt to read them fails."""
    original_contents = {
        path: path.read_bytes() for path in get_data_file_mtimes(folder)
    }
    assert original_contents
    try:
        for path in original_contents:
            path.write_text("damaged on purpose")
        yield
    finally:
        for path, content in original_contents.items():
            path.write_bytes(content)


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring the previous values on exit."""
    previous_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)

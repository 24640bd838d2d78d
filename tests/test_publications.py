"""Tests for the storage primitives behind publications, their writer lease and the outbox."""

import time
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import date

import pytest
from quickhook.sources.files import AppendOnlyLog, DoubleBufferedValue
from tests.support import column

MONDAY = date(2023, 7, 31)
TUESDAY = date(2023, 8, 1)
WEDNESDAY = date(2023, 8, 2)
NOTES_SCHEMA = {"game_date": "date", "note": "string"}


def test_exactly_one_concurrent_writer_commits_each_sequence_number(spark, tmp_path):
    log = AppendOnlyLog(spark, str(tmp_path))
    for sequence_number in range(1, 12):
        assert log.latest() == sequence_number - 1
        with ThreadPoolExecutor(6) as pool:
            committed = list(pool.map(log.add, [sequence_number] * 6, range(6)))
        assert committed.count(True) == 1 and log.get(
            sequence_number
        ) == committed.index(True)


@pytest.mark.parametrize("torn", ["", '[3, "thi'])
def test_double_buffer_falls_back_to_previous_value_after_torn_write(
    spark, tmp_path, torn
):
    buffered_value = DoubleBufferedValue(spark, str(tmp_path))
    for value in ("first", "second", "third"):
        buffered_value.set(value)
    (tmp_path / "1.json").write_text(torn)
    assert buffered_value.get() == "second"
    buffered_value.set("fourth")
    assert buffered_value.get() == "fourth" and len(list(tmp_path.glob("*.json"))) == 2

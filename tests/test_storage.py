"""Tests for feeds, stored tables, CSV files and the ingestion jobs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from quickhook.functions.expressions import derive
from quickhook.jobs.train import build_training_table
from quickhook.sources import scratch, tables
from quickhook.sources.csv_files import read_csv, write_csv
from quickhook.sources.feeds import Feeds
from quickhook.sources.schemas import SchemaError
from quickhook.sources.snapshots import combine_snapshots
from quickhook.sources.tables import AppendOnlyTable, DayPartitionedTable, KeyedTable
from tests.league import EDGE_CASE_STRINGS
from tests.support import (
    assert_same_rows,
    column,
    get_data_file_mtimes,
    create_dataframe,
)

MONDAY = date(2023, 7, 31)
TUESDAY = date(2023, 8, 1)
WEDNESDAY = date(2023, 8, 2)
NOTES_SCHEMA = {"id": "int", "game_date": "date", "note": "string"}
THREE_DAY_ROWS = [(1, MONDAY, "a"), (2, TUESDAY, "b"), (3, WEDNESDAY, "c")]


@pytest.fixture
def history(spark, tmp_path):
    table = DayPartitionedTable(spark, f"{tmp_path}/notes", NOTES_SCHEMA)
    table.replace(create_dataframe(spark, THREE_DAY_ROWS, **NOTES_SCHEMA))
    return table


@pytest.fixture
def archive(spark, tmp_path):
    table = AppendOnlyTable(spark, f"{tmp_path}/notes", NOTES_SCHEMA)
    table.merge(create_dataframe(spark, THREE_DAY_ROWS, **NOTES_SCHEMA), ["id"])
    return table


def test_unwritten_table_reads_as_empty(spark, tmp_path):
    table = DayPartitionedTable(spark, f"{tmp_path}/none", NOTES_SCHEMA)
    assert (
        table.read().dtypes,
        table.read().count(),
        table.read([MONDAY]).count(),
    ) == (list(NOTES_SCHEMA.items()), 0, 0)


@pytest.mark.parametrize("few_rows", [tables.FEW_ROWS, 0])
def test_replace_overwrites_or_clears_only_target_dates(
    spark, history, monkeypatch, few_rows
):
    monkeypatch.setattr(tables, "FEW_ROWS", few_rows)
    mtimes_before = get_data_file_mtimes(f"{history.path}/month=2023-07")
    for _ in range(2):
        history.replace(
            create_dataframe(spark, [(4, TUESDAY, "d")], **NOTES_SCHEMA),
            [TUESDAY, WEDNESDAY],
        )
    assert sorted(history.read().collect()) == [(1, MONDAY, "a"), (4, TUESDAY, "d")]
    assert (
        mtimes_before
        and get_data_file_mtimes(f"{history.path}/month=2023-07") == mtimes_before
    )


def test_merge_appends_each_new_row_once_without_rewriting_files(spark, archive):
    mtimes_before = get_data_file_mtimes(archive.path)
    batch_df = create_dataframe(
        spark, [(1, MONDAY, "a"), (5, MONDAY, None), (5, MONDAY, None)], **NOTES_SCHEMA
    )
    assert archive.merge(batch_df, ["id"]) == [MONDAY]
    mtimes_after = get_data_file_mtimes(archive.path)
    archive.merge(batch_df, ["id"])
    assert column(archive.read(), "id", "id") == [1, 2, 3, 5]
    assert (
        mtimes_before.items()
        < mtimes_after.items()
        == get_data_file_mtimes(archive.path).items()
    )


def test_failed_write_preserves_existing_data(history):
    failing_df = history.read([MONDAY]).selectExpr(
        "id", "game_date", "string(raise_error('lost executor')) AS note"
    )
    with pytest.raises(Exception, match="lost executor"):
        history.replace(failing_df)
    assert column(history.read(), "note", "id") == ["a", "b", "c"]


def test_merge_ignores_uncommitted_files_from_aborted_write(spark, archive):
    batch_df = create_dataframe(spark, [(5, MONDAY, "late")], **NOTES_SCHEMA)
    uncommitted_path = (
        f"{archive.path}/_temporary/0/task_202308010000_0000_m_000000/month=2023-07"
    )
    batch_df.drop("game_date").write.parquet(uncommitted_path)
    archive.merge(batch_df, ["id"])
    assert column(archive.read(), "id", "id") == [1, 2, 3, 5]


def test_single_key_upsert_does_not_rewrite_files(spark, tmp_path):
    table = KeyedTable(spark, f"{tmp_path}/notes", NOTES_SCHEMA, ["id"])
    table.upsert(create_dataframe(spark, THREE_DAY_ROWS, **NOTES_SCHEMA))
    mtimes_before = get_data_file_mtimes(table.path)
    for note in "yz":
        table.upsert(create_dataframe(spark, [(2, TUESDAY, note)], **NOTES_SCHEMA))
    assert mtimes_before.items() < get_data_file_mtimes(table.path).items()
    assert column(table.read(), "note", "id") == ["a", "z", "c"]


@pytest.mark.parametrize("changes_per_copy", [0, 1, 9])
def test_upsert_preserves_other_records_even_if_interrupted(
    spark, tmp_path, monkeypatch, changes_per_copy
):
    monkeypatch.setattr(tables, "CHANGES_PER_COPY", changes_per_copy)
    table = KeyedTable(spark, f"{tmp_path}/notes", NOTES_SCHEMA, ["id"])
    table.upsert(
        create_dataframe(
            spark, [(row_id, MONDAY, "old") for row_id in range(5)], **NOTES_SCHEMA
        )
    )
    create_dataframe(
        spark, [(9, MONDAY, "half written")], **NOTES_SCHEMA
    ).write.parquet(f"{table.path}/b/version=2")
    create_dataframe(
        spark, [(9, MONDAY, "half written")], **NOTES_SCHEMA
    ).write.parquet(f"{table.path}/a/change=1/unfinished")
    assert table.read().count() == 5
    table.upsert(
        derive(
            table.read().filter("id = 4"), id="explode(array(id, id + 1))", note="'new'"
        )
    )
    table.upsert(create_dataframe(spark, [], **NOTES_SCHEMA))
    assert column(table.read(), "note", "id") == ["old"] * 4 + ["new"] * 2


def test_csv_round_trips_edge_case_strings(spark, tmp_path):
    # Synthetic strings that commonly break CSV handling.
    texts = [
        *EDGE_CASE_STRINGS,
        '""',
        '\\"',
        "\r",
        "\n",
        "\r\n",
        "ends\r",
        "\t",
        " ",
        ",",
    ]
    texts += ["\ufeffmark", "nul\0byte", "x" * 100_000]
    schema = {"first": "string", "id": "int", "last": "string"}
    df = create_dataframe(
        spark, [(text, row_id, text) for row_id, text in enumerate(texts)], **schema
    )
    write_csv(df, f"{tmp_path}/texts")
    assert_same_rows(read_csv(spark, f"{tmp_path}/texts", schema), df)


# Intentionally malformed files.
@pytest.mark.parametrize(
    "content",
    [
        "id,game_date,note\n1,not a date,x\n",
        "id,game_date,note\n1,2023-08-01\n",
        "id,note,game_date\r\n1,,,\r\n",
    ],
    ids=["value", "too few", "too many"],
)
def test_malformed_csv_fails_even_when_bad_column_is_not_selected(
    spark, tmp_path, content
):
    (tmp_path / "notes.csv").write_text(content)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA).select("id").collect()


@pytest.mark.parametrize("multi_line", [True, False])
def test_csv_columns_resolve_by_name_per_file_regardless_of_line_endings(
    spark, tmp_path, multi_line
):
    (tmp_path / "plain.csv").write_bytes(b"id,game_date,note\n1,2023-07-31,a\n")
    (tmp_path / "other system.csv").write_bytes(
        b'\xef\xbb\xbf"note",game_date,id\r\nb,2023-08-01,2\r\n'
    )
    (tmp_path / "wide.csv").write_bytes(
        b'"x,y",id,ID,game_date,note\r\n"""1"",2",3,no,2023-08-02,"c"'
    )
    assert (
        sorted(read_csv(spark, str(tmp_path), NOTES_SCHEMA, multi_line).collect())
        == THREE_DAY_ROWS
    )


def test_csv_missing_schema_column_is_rejected(spark, tmp_path):
    (tmp_path / "notes.csv").write_text("id,remark,game_date\n1,,\n")
    with pytest.raises(SchemaError, match="notes.csv: no column note"):
        read_csv(spark, str(tmp_path), NOTES_SCHEMA)


def test_snapshots_combine_by_column_name(spark, tmp_path):
    create_dataframe(
        spark, [(1, "a"), (2, None)], id="int", old="string"
    ).write.parquet(f"{tmp_path}/then")
    create_dataframe(
        spark, [(None, 2), (0.5, 3)], new="double", id="int"
    ).write.parquet(f"{tmp_path}/now")
    combined_df = combine_snapshots(spark, [f"{tmp_path}/then", f"{tmp_path}/now"])
    assert sorted(combined_df.collect()) == [
        (1, "a", None),
        (2, None, None),
        (3, None, 0.5),
    ]


def test_schema_error_lists_every_missing_or_mistyped_column(league, tmp_path):
    derive(league["pitches"].drop("stand"), des="1").write.parquet(
        f"{tmp_path}/pitches.parquet"
    )
    with pytest.raises(
        SchemaError,
        match="pitches: column stand is missing; column des is int, not string",
    ):
        build_training_table(Feeds(league.spark, str(tmp_path)), f"{tmp_path}/table")


def test_intermediate_results_use_session_checkpoint_dir(spark):
    scratch_dir = Path(scratch.new_folder(spark, "anything").removeprefix("file:"))
    assert scratch_dir.is_relative_to(spark.conf.get(scratch.CHECKPOINT_SETTING))


def test_cluster_without_shared_checkpoint_dir_is_rejected():
    cluster_session = SimpleNamespace(
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
        conf={},
    )
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_dir(cluster_session)

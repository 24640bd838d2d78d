"""Tests for roster file ingestion and the ingestion ledger. All players and files are synthetic."""

import os
import time
from datetime import date

import pytest

from quickhook import cli
from quickhook.jobs import roster_deliveries
from quickhook.jobs.roster_deliveries import (
    delivery_ledger,
    listing_history,
    load_deliveries,
    get_quarantined_deliveries,
)
from quickhook.sources.ledger import IngestionLedger
from quickhook.sources.schemas import ROSTER_POSITIONS_SCHEMA
from tests.support import column, get_data_file_mtimes, record_calls, settings

MONDAY = date(2023, 7, 31)
TUESDAY = date(2023, 8, 1)
HEADER = ",".join(ROSTER_POSITIONS_SCHEMA)


class Inbox:
    def __init__(self, league, folder):
        self.league = league
        self.path = folder / "in box"
        self.out = f"{folder}/out"

    def put(self, name, text):
        (self.path / name).parent.mkdir(parents=True, exist_ok=True)
        (self.path / name).write_text(text)

    def deliver(self, name, roster_date, player=None, pos="RP", extra=""):
        self.put(
            name,
            f"{HEADER}\n{player or name},Made Up,{pos},07,R,L,an,{roster_date}\n{extra}",
        )

    def load(self):
        return sorted(
            load_deliveries(
                str(self.path), self.league["team_aliases"], self.out
            ).collect()
        )

    def players(self):
        return column(
            listing_history(self.league.spark, self.out).read(),
            "player_id",
            "player_id",
        )

    def refused(self):
        records = get_quarantined_deliveries(self.league.spark, self.out).collect()
        return sorted(
            (os.path.basename(record.delivery), record.reason) for record in records
        )


@pytest.fixture
def inbox(league, tmp_path):
    return Inbox(league, tmp_path)


def test_malformed_delivery_is_fully_quarantined_until_fixed(spark, inbox):
    inbox.deliver("monday.csv", MONDAY)
    inbox.deliver("tuesday/1.csv", TUESDAY)
    inbox.deliver("tuesday/2.csv", TUESDAY, extra="cut off\n")
    report = inbox.load()
    assert report == [
        (MONDAY, "loaded", 1, 1, 1, 1, 0),
        (TUESDAY, "malformed", 0, 0, 0, 0, 0),
    ]
    assert inbox.refused() == [("tuesday", "malformed")]
    inbox.deliver("tuesday/2.csv", TUESDAY)
    assert (inbox.load(), inbox.refused()) == (
        [report[0], (TUESDAY, "loaded", 2, 1, 2, 2, 0)],
        [],
    )
    ledger_df = (
        delivery_ledger(spark, inbox.out).read().orderBy("load_number", "delivery")
    )
    assert column(ledger_df, "reason") == [None, "malformed", None]


def test_quarantine_retains_deleted_and_header_only_files_missing_date_column(inbox):
    header_without_date = HEADER.removesuffix(",roster_date")
    inbox.put("first.csv", f"{header_without_date}\n1,Made Up,RP,07,R,L,an\n")
    assert inbox.load() == []
    (inbox.path / "first.csv").unlink()
    inbox.put("header.csv", f"{header_without_date}\n")
    inbox.put("quiet.csv", f"{HEADER}\n")
    assert (inbox.load(), inbox.refused()) == (
        [],
        [("first.csv", "missing_column"), ("header.csv", "missing_column")],
    )


def test_incremental_load_parses_only_changed_files_and_replaces_only_their_listings(
    inbox, monkeypatch
):
    inspect_calls = []
    monkeypatch.setattr(
        roster_deliveries,
        "inspect_csv",
        record_calls(roster_deliveries.inspect_csv, inspect_calls),
    )
    inbox.deliver("east [1] 100%.csv", MONDAY, player="a")
    inbox.deliver("west.csv", MONDAY, player="b")
    inbox.deliver("next.csv", TUESDAY, player="c")
    report = inbox.load()
    mtimes_before = get_data_file_mtimes(f"{inbox.out}/listings")
    os.utime(inbox.path / "west.csv", (0, 0))
    assert (
        inbox.load(),
        len(inspect_calls),
        get_data_file_mtimes(f"{inbox.out}/listings"),
    ) == (report, 1, mtimes_before)
    inbox.deliver("west.csv", MONDAY, player="d")
    inbox.deliver("next.csv", TUESDAY, pos="SS")
    assert (inbox.load()[1], inbox.players()) == (
        (TUESDAY, "loaded", 0, 0, 0, 0, 0),
        ["a", "d"],
    )
    assert sorted(map(os.path.basename, inspect_calls[1][0][1])) == [
        "next.csv",
        "west.csv",
    ]


def test_load_is_reprocessed_after_failure_before_ledger_commit(inbox, monkeypatch):
    inbox.deliver("monday.csv", MONDAY, player="a")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(IngestionLedger, "add", lambda *_: 1 / 0)
        inbox.load()
    assert (inbox.load(), inbox.players()) == (
        [(MONDAY, "loaded", 1, 1, 1, 1, 0)],
        ["a"],
    )


def test_ledger_history_counts_versions_and_retains_resolved_errors(
    spark, inbox, tmp_path, monkeypatch
):
    assert delivery_ledger(spark, inbox.out).history().isEmpty()
    inbox.deliver("a+b 100%.csv", MONDAY, extra="cut off\n")
    inbox.put("header.csv", "player_id\n")
    inbox.load()
    inbox.deliver("a+b 100%.csv", MONDAY)
    os.utime(inbox.path / "header.csv", (0, 0))
    inbox.load()
    assert sorted(delivery_ledger(spark, inbox.out).history().collect()) == [
        ("a+b 100%.csv", 2, 1, 1, 2, 1, None, "malformed"),
        ("header.csv", 1, 1, 1, 1, 0, "missing_column", "missing_column"),
    ]
    output_path = f"{tmp_path}/refused"
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    cli.main(
        [
            "deliveries",
            "--feeds",
            inbox.league.folder,
            "--folder",
            inbox.out,
            "--refused",
            "--save",
            output_path,
        ]
    )
    assert column(spark.read.parquet(output_path), "delivery") == ["header.csv"]


def test_digest_depends_on_line_order_but_not_input_splits(spark, inbox):
    def compute_digests():
        return column(
            delivery_ledger(spark, inbox.out).survey(str(inbox.path)),
            "digest",
            "delivery",
        )

    lines = [f"line {line_number}\n" for line_number in range(300)]
    for name, file_lines in {
        "a": lines,
        "b": lines,
        "c": [*lines[:-2], lines[-1], lines[-2]],
    }.items():
        inbox.put(name, "".join(file_lines))
    original, copy, swapped = compute_digests()
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 500}):
        assert (
            compute_digests() == [original, copy, swapped]
            and original == copy != swapped
        )

"""Ingest the sports site's roster files into the pitcher listing history and quarantine invalid deliveries."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quickhook.features.clubs import RELIEVER, pitcher_listings
from quickhook.functions.expressions import aggregate, derive
from quickhook.operators.lookup import Lookup
from quickhook.sources.csv_files import inspect_csv
from quickhook.sources.feeds import collect_distinct_dates
from quickhook.sources.files import AppendOnlyLog
from quickhook.sources.lease import Lease
from quickhook.sources.ledger import IngestionLedger, get_delivery_paths
from quickhook.sources.publications import LEASE_SECONDS
from quickhook.sources.schemas import LISTINGS_SCHEMA, ROSTER_POSITIONS_SCHEMA
from quickhook.sources.scratch import checkpoint
from quickhook.sources.tables import DayPartitionedTable

LOADED = "loaded"


def listing_history(spark: SparkSession, folder: str) -> DayPartitionedTable:
    """Return the history table of starter and reliever listings."""
    return DayPartitionedTable(
        spark, f"{folder}/listings", LISTINGS_SCHEMA, day="roster_date"
    )


def delivery_ledger(spark: SparkSession, folder: str) -> IngestionLedger:
    """Return the ledger of every state of every delivery seen. Rejections are retained even after a correction."""
    return IngestionLedger(spark, f"{folder}/ledger")


def get_quarantined_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Return rejected deliveries that are still uncorrected, with the `reason`, even if their files were deleted."""
    return (
        delivery_ledger(spark, folder)
        .latest()
        .filter("reason IS NOT NULL")
        .drop("stamp")
    )


def load_deliveries(
    inbox: str, aliases: DataFrame, folder: str, multi_line: bool = True
) -> DataFrame:
    """Load new and changed deliveries (CSV files or subfolders of `inbox`) and report on every date in the inbox.

    A delivery with a missing column or a malformed record is rejected entirely and removes nothing from the history.
    A valid delivery overwrites the date partitions it covers, preserving rows from other deliveries still in the
    inbox. A delivery whose content is already in the ledger is not parsed again and changes nothing.

    Concurrent loads could overwrite each other's rows for a date while both record their deliveries as ingested. To
    prevent this, a load holds a lease and renews it before each write, and a second load raises `LeaseError`.
    """
    spark = aliases.sparkSession
    ledger = delivery_ledger(spark, folder)
    history = listing_history(spark, folder)
    with Lease(AppendOnlyLog(spark, f"{folder}/_leases"), LEASE_SECONDS) as lease:
        deliveries = ledger.survey(inbox)
        if paths := get_delivery_paths(deliveries.filter("is_new")):
            parsed = inspect_csv(spark, paths, ROSTER_POSITIONS_SCHEMA, multi_line)
            records = checkpoint(
                derive(parsed, delivery=ledger.delivery_of(inbox)).drop("file")
            )
            validated = Lookup.of(
                _with_validation_results(deliveries.drop("files"), records)
            )
            lease.renew()
            _store(history, validated, pitcher_listings(records, aliases, "delivery"))
            deliveries = validated.rows
        if not (modified := deliveries.filter("is_touched")).isEmpty():
            lease.renew()
            ledger.add(modified)
    return _build_load_report(history, deliveries)


def _with_validation_results(deliveries: DataFrame, records: DataFrame) -> DataFrame:
    results = aggregate(
        records,
        ["delivery"],
        fault="max(fault)",
        named="sort_array(collect_set(roster_date))",
    )
    return derive(
        deliveries.join(results, "delivery", "left"),
        reason="IF(is_new, fault, reason)",
        days="IF(is_new, coalesce(named, array()), days)",
        is_taken="is_new AND fault IS NULL",
    )


def _store(
    history: DayPartitionedTable, deliveries: Lookup, listings: DataFrame
) -> None:
    """Write listings with their source deliveries, so a partition can be rebuilt without reparsing older files."""

    def filter_by_delivery(df: DataFrame, condition: str) -> DataFrame:
        return df.join(
            deliveries.sized(deliveries.rows.filter(condition)), "delivery", "left_semi"
        )

    lineage_table = replace(
        history, schema={**LISTINGS_SCHEMA, "deliveries": "array<string>"}
    )
    affected_dates = _collect_delivery_dates(deliveries.rows.filter("is_taken"))
    existing = derive(
        lineage_table.read(affected_dates), delivery="explode(deliveries)"
    ).drop("deliveries")
    merged = filter_by_delivery(listings, "is_taken").unionByName(
        filter_by_delivery(existing, "NOT is_taken")
    )
    lineage_table.replace(
        aggregate(merged, list(LISTINGS_SCHEMA), deliveries="collect_set(delivery)"),
        affected_dates,
    )


def _build_load_report(
    history: DayPartitionedTable, deliveries: DataFrame
) -> DataFrame:
    daily_counts = aggregate(
        history.read(_collect_delivery_dates(deliveries)),
        ["roster_date"],
        n_listings="count(*)",
        n_clubs="count(DISTINCT team)",
        n_relievers=f"count_if(pos = '{RELIEVER}')",
        n_left="count_if(throws = 'L')",
        n_no_jersey="count_if(jersey IS NULL)",
    )
    statuses = aggregate(
        derive(deliveries, roster_date="explode(days)"),
        ["roster_date"],
        status="max(reason)",
    )
    return statuses.join(daily_counts, "roster_date", "left").fillna(LOADED).fillna(0)


def _collect_delivery_dates(deliveries: DataFrame) -> Sequence[date]:
    return collect_distinct_dates(deliveries.selectExpr("explode(days) AS day"), "day")

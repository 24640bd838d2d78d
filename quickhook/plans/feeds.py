"""Queries that load, clean and store the feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quickhook.features import labels, plays, serving
from quickhook.features.crosswalk import id_crosswalk
from quickhook.functions.expressions import aggregate, literal
from quickhook.jobs import ingest
from quickhook.jobs.warehouse import Warehouse
from quickhook.reports.audits import IS_LATE
from quickhook.sources.csv_files import read_csv
from quickhook.sources.feeds import Feeds, latest_day
from quickhook.sources.schemas import PITCH_KEY, PITCHES_SCHEMA
from quickhook.sources.scratch import new_folder
from quickhook.sources.tables import write_table


def plate_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Return every play with normalized team codes, game id, base-out state and other row-level features."""
    return plays.plate_appearances(serving.clean_pitches(Feeds(spark, folder)))


def game_winners(spark: SparkSession, folder: str) -> DataFrame:
    """Return the winner of each game in the game log, using the feed's team codes and excluding doubleheaders."""
    feeds = Feeds(spark, folder)
    return labels.game_winners(feeds["game_log"], feeds["team_aliases"])


def labelled_plate_appearances(spark: SparkSession, folder: str) -> DataFrame:
    """Return plays from games with a single known winner, labelled with whether the pitching team won."""
    output_cols = ["game_date", "game_year", "game_id", "pitching_team"]
    plays_df = plays.plate_appearances(
        serving.clean_pitches(Feeds(spark, folder)), [*output_cols, *plays.MATCHUP]
    )
    return labels.with_win_label(plays_df, game_winners(spark, folder)).select(
        *PITCH_KEY, *output_cols, "winner", "win"
    )


def schedule_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each scheduled game with its two team codes, game id and final score."""
    return serving.load_schedule(Feeds(spark, folder))


def pitching_staff(spark: SparkSession, folder: str) -> DataFrame:
    """Return each team's pitchers per day with person id, role and throwing hand, joined from both roster sources."""
    return serving.load_pitching_staff(Feeds(spark, folder))


def player_id_crosswalk(spark: SparkSession, folder: str) -> DataFrame:
    """Write the mapping from sports site pitcher ids to person ids, by voting over jersey matches across all days."""
    feeds = Feeds(spark, folder)
    return write_table(
        id_crosswalk(
            serving.load_pitcher_listings(feeds), serving.load_roster_entries(feeds)
        ),
        new_folder(spark, "crosswalk"),
    )


def season_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest every season of the feed into a table and CSV files, and return daily row counts."""
    feeds = Feeds(spark, folder)
    return ingest.pull_seasons(
        feeds, ingest.seasons_in(feeds["pitches"]), new_folder(spark, "seasons")
    )


def pitch_csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Export the pitches to CSV and read them back, returning the columns a round trip is most likely to corrupt."""
    csv_path = new_folder(spark, "pitch-csv")
    ingest.export_csv(Feeds(spark, folder)["pitches"], csv_path)
    format_sensitive_cols = [
        "player_name",
        "events",
        "on_1b",
        "woba_value",
        "release_speed",
        "des",
        "posted_at",
    ]
    return read_csv(spark, csv_path, PITCHES_SCHEMA).select(
        *PITCH_KEY, "game_year", "game_date", *format_sensitive_cols
    )


def pitch_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Validate the feed against the feature pipeline's assumptions, and return quarantined pitches with reasons."""
    _, quarantine = ingest.validate_pitches(
        Feeds(spark, folder), new_folder(spark, "validation")
    )
    return quarantine.select(*PITCH_KEY, "game_date", "reasons")


def roster_history_update(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill the roster history before the latest day, then load that day twice to exercise idempotency."""
    feeds = Feeds(spark, folder)
    history = Warehouse.at(spark, new_folder(spark, "warehouse")).rosters
    roster_entries = serving.load_roster_entries(feeds)
    latest_date = literal(latest_day(feeds["active_rosters"], "roster_date"))
    history.replace(roster_entries.filter(f"roster_date < {latest_date}"))
    for _ in range(2):
        history.replace(roster_entries.filter(f"roster_date = {latest_date}"))
    return history.read()


def pitch_history_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill on-time pitches, merge the latest day and then late-arriving pitches, and return daily counts.

    Both incremental batches are merged twice to exercise idempotency.
    """
    pitches = Feeds(spark, folder)["pitches"]
    history = Warehouse.at(spark, new_folder(spark, "warehouse")).pitches
    on_time_pitches = pitches.filter(f"NOT {IS_LATE}")
    latest_date = literal(latest_day(pitches))
    history.merge(on_time_pitches.filter(f"game_date < {latest_date}"), PITCH_KEY)
    for batch in (
        on_time_pitches.filter(f"game_date = {latest_date}"),
        pitches.filter(IS_LATE),
    ):
        affected_dates = history.merge(batch, PITCH_KEY)
        history.merge(batch, PITCH_KEY, affected_dates)
    return aggregate(
        history.read(),
        ["game_date"],
        n_pitches="count(*)",
        n_games="count(DISTINCT game_pk)",
        n_late=f"count_if({IS_LATE})",
        last_posted="max(posted_at)",
    )

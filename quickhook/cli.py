"""Run the jobs and the ready-made queries from the command line, locally or through `spark-submit`."""

from __future__ import annotations

import argparse
import inspect
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quickhook.features import serving
from quickhook.features.crosswalk import id_crosswalk
from quickhook.functions.expressions import literal
from quickhook.functions.scalars import utc_date
from quickhook.jobs import ingest, promotion, restatement, roster_deliveries, tuning
from quickhook.jobs.daily import DailyJob
from quickhook.jobs.outbox import Outbox, TableReceiver
from quickhook.jobs.season import rescore_season
from quickhook.jobs.train import (
    build_training_table,
    out_of_bag_error,
    train_and_publish,
)
from quickhook.jobs.warehouse import HISTORIES, Warehouse
from quickhook.models.bundle import Models, load_forest, release_forest
from quickhook.models.forest import ForestSettings
from quickhook.plans import audits, candidates, form, models, runs, scores
from quickhook.plans import feeds as feed_queries
from quickhook.seasons import CURRENT_SEASON, TRAINING_SEASONS
from quickhook.session import build_session
from quickhook.sources.csv_files import read_csv
from quickhook.sources.feeds import Feeds
from quickhook.sources.schemas import ROSTER_POSITIONS_SCHEMA
from quickhook.sources.tables import write_table
from quickhook.streaming.games import (
    PitcherLines,
    PitchIngest,
    PitchingChanges,
    ResultJoin,
)
from quickhook.streaming.players import PitcherForm, RosterUpsert
from quickhook.streaming.scores import TeamGameScores

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (feed_queries, form, candidates, models, scores, runs, audits)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}

STREAMS = {
    "pitches": PitchIngest,
    "lines": PitcherLines,
    "results": ResultJoin,
    "rosters": RosterUpsert,
    "changes": PitchingChanges,
    "form": PitcherForm,
    "scores": TeamGameScores,
}


def pull(feeds: Feeds, args: Namespace) -> DataFrame:
    """Store whole seasons of pitches as tables and CSV files."""
    return ingest.pull_seasons(
        feeds, args.seasons or ingest.seasons_in(feeds["pitches"]), args.folder
    )


def validate(feeds: Feeds, args: Namespace) -> DataFrame:
    """Split the pitches into accepted and quarantined ones."""
    _, quarantine = ingest.validate_pitches(feeds, args.folder)
    return quarantine.groupBy("reasons").count()


def train(feeds: Feeds, args: Namespace) -> DataFrame:
    """Build the training table, test on the last season, and publish the models in FOLDER/models."""
    return train_and_publish(feeds, args.folder, args.seasons, _forest_settings(args))


def tune(feeds: Feeds, args: Namespace) -> DataFrame:
    """Test depths and leaf sizes of the forest on the last season, and put the best into service."""
    table = build_training_table(feeds, f"{args.folder}/training_table", args.seasons)
    choices = tuning.settings_grid(_forest_settings(args), args.depths, args.leaf_rows)
    return tuning.release_tuned(
        feeds,
        table,
        choices,
        args.folder,
        _releases_path(args),
        args.name or "tuned",
        args.seasons,
    )


def grow(feeds: Feeds, args: Namespace) -> DataFrame:
    """Grow a forest of any size into the node table FOLDER/runs, and report its out-of-bag error tree by tree."""
    table = build_training_table(feeds, f"{args.folder}/training_table", args.seasons)
    return out_of_bag_error(table, args.folder, _forest_settings(args))


def release(feeds: Feeds, args: Namespace) -> None:
    """Put the forest in FOLDER/runs into service, beside the win and change models that are in service now."""
    release_forest(
        feeds,
        _releases_path(args),
        load_forest(feeds.spark, f"{args.folder}/runs"),
        args.name,
    )


def promote(feeds: Feeds, args: Namespace) -> DataFrame:
    """Train fresh models, and release in FOLDER/models those that beat the live ones on the season's plays."""
    season = args.season or CURRENT_SEASON
    return promotion.promote_models(
        feeds, args.folder, season, _load_models(feeds, args), _forest_settings(args)
    )


def load_rosters(feeds: Feeds, args: Namespace) -> DataFrame:
    """Take a folder of the sports site's CSV deliveries into a history, and set faulty ones aside."""
    return roster_deliveries.load_deliveries(
        args.deliveries, feeds["team_aliases"], args.folder, not args.single_line
    )


def deliveries(feeds: Feeds, args: Namespace) -> DataFrame:
    """List the roster deliveries on record: how often each was sent and refused, and why."""
    history = roster_deliveries.delivery_ledger(feeds.spark, args.folder).history()
    return history.filter("reason IS NOT NULL") if args.refused else history


def link_ids(feeds: Feeds, args: Namespace) -> DataFrame:
    """Map the sports site's pitcher ids to the league's person ids, in place of an earlier FOLDER/crosswalk."""
    return write_table(
        id_crosswalk(
            serving.load_pitcher_listings(feeds), serving.load_roster_entries(feeds)
        ),
        f"{args.folder}/crosswalk",
    )


def backfill(feeds: Feeds, args: Namespace) -> None:
    """Fill a warehouse with a season's days before a date."""
    _build_daily_job(feeds, args).backfill(args.before, args.hindsight)


def daily(feeds: Feeds, args: Namespace) -> DataFrame:
    """Score the day before the run date and write its messages."""
    return _build_daily_job(feeds, args).run(args.run_date, args.resume)


def catch_up(feeds: Feeds, args: Namespace) -> DataFrame:
    """Score a range of missed days in order, each in its own season."""
    return _build_daily_job(feeds, args).catch_up(args.first, args.last, args.resume)


def merge(feeds: Feeds, args: Namespace) -> None:
    """Add the pitches published since a date to a warehouse's history, whichever days they belong to."""
    restatement.merge_late(
        Warehouse.at(feeds.spark, args.folder), _get_pitches_posted_since(feeds, args)
    )


def restate(feeds: Feeds, args: Namespace) -> DataFrame:
    """Merge likewise, score the stored days that late pitches reach again, and list the corrected messages."""
    return restatement.restate(
        _build_daily_job(feeds, args), _get_pitches_posted_since(feeds, args)
    )


def rescore(feeds: Feeds, args: Namespace) -> None:
    """Replace a season of a warehouse's decision history, as after a model change."""
    history = Warehouse.at(feeds.spark, args.folder).decisions
    rescore_season(
        feeds,
        args.season or CURRENT_SEASON,
        history,
        _load_models(feeds, args),
        not args.free_choices_only,
    )


def offer(feeds: Feeds, args: Namespace) -> DataFrame:
    """Put a warehouse's new and corrected messages in FOLDER/outbox, and list all that is pending there."""
    tables = Warehouse.published(feeds.spark, args.folder)
    outbox = Outbox.at(feeds.spark, f"{args.folder}/outbox")
    outbox.offer(
        tables.messages.read_after(args.after),
        args.edition or f"publication {tables.catalog.number}",
    )
    return outbox.pending()


def send(feeds: Feeds, args: Namespace) -> None:
    """Hand what is pending in FOLDER/outbox over to a table for posting."""
    Outbox.at(feeds.spark, f"{args.folder}/outbox").send(
        TableReceiver(feeds.spark, args.to)
    )


def export(feeds: Feeds, args: Namespace) -> DataFrame:
    """Read one of a warehouse's tables as it was published."""
    return getattr(
        Warehouse.published(feeds.spark, args.folder, args.publication), args.table
    ).read()


def unused(feeds: Feeds, args: Namespace) -> None:
    """Print the folders of a warehouse that its latest publication doesn't need."""
    for folder in Warehouse.published(feeds.spark, args.folder).unused_folders():
        print(folder)


def stream(feeds: Feeds, args: Namespace) -> DataFrame:
    """Keep a table current from the files that arrive in LANDING/<feed name>."""
    kind, inputs = STREAMS[args.table], []
    if kind in (PitchingChanges, PitcherForm):
        inputs = [feeds["team_aliases"]]
    elif kind is TeamGameScores:
        inputs = [feeds, _load_models(feeds, args), args.season or CURRENT_SEASON]
    job = kind(
        feeds.spark,
        args.landing,
        args.folder,
        *inputs,
        files_per_batch=args.files_per_batch,
    )
    job.start(args.every).awaitTermination()
    return job.current()


def query(feeds: Feeds, args: Namespace) -> DataFrame:
    """Run one of the ready-made queries."""
    return QUERIES[args.name](feeds.spark, feeds.folder)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, and show or save what it reports."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("quickhook").setLevel(logging.INFO)
    feeds = Feeds(build_session(args.local), args.feeds)
    if getattr(args, "roster_csv", None):
        lists = read_csv(
            feeds.spark,
            args.roster_csv,
            ROSTER_POSITIONS_SCHEMA,
            multi_line=not args.single_line,
        )
        feeds = feeds.using(roster_positions=lists)
    report = args.command(feeds, args)
    if report is not None and args.save:
        report.write.parquet(args.save)
    elif report is not None:
        report.show(truncate=False)


def _load_models(feeds: Feeds, args: Namespace) -> Models:
    return (
        Models.load(feeds.spark, args.models)
        if args.models
        else Models.from_feeds(feeds)
    )


def _releases_path(args: Namespace) -> str:
    return args.models or f"{args.folder}/models"


def _build_daily_job(feeds: Feeds, args: Namespace) -> DailyJob:
    return DailyJob(
        feeds,
        Warehouse.at(feeds.spark, args.folder),
        args.models or Models.from_feeds(feeds),
        args.season,
    )


def _get_pitches_posted_since(feeds: Feeds, args: Namespace) -> DataFrame:
    return feeds["pitches"].filter(
        f"{utc_date('posted_at')} >= {literal(args.posted_since)}"
    )


def _forest_settings(args: Namespace) -> ForestSettings:
    return ForestSettings(
        **{name: getattr(args, name) for name in vars(ForestSettings())}
    )


def _build_parser() -> argparse.ArgumentParser:
    common, stored, scoring, resumable, forest, late = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    common.add_argument(
        "--feeds", required=True, help="folder with one NAME.parquet per feed"
    )
    common.add_argument(
        "--local",
        type=int,
        metavar="CORES",
        help="run on this machine instead of a cluster",
    )
    common.add_argument(
        "--save",
        metavar="PATH",
        help="write the whole result to a new folder instead of showing it",
    )
    stored.add_argument(
        "--folder", required=True, help="where the job keeps its tables"
    )
    scoring.add_argument(
        "--models",
        metavar="PATH",
        help="a folder of releases; default: the models in the feeds",
    )
    scoring.add_argument("--season", type=int, help="the season to score")
    scoring.add_argument(
        "--roster-csv", metavar="PATH", help="read the sports site's lists from CSV"
    )
    single_line = {
        "action": "store_true",
        "help": "no CSV value has a line break, so tasks can share a large file",
    }
    scoring.add_argument("--single-line", **single_line)
    late.add_argument("--posted-since", type=date.fromisoformat, required=True)
    for name, default in vars(ForestSettings()).items():
        forest.add_argument(
            f"--{name.replace('_', '-')}",
            type=int,
            default=default,
            help="default: %(default)s",
        )
    resumable.add_argument(
        "--resume",
        action="store_true",
        help="keep the candidates that a stopped run has drafted",
    )

    releasing = argparse.ArgumentParser(add_help=False)
    releasing.add_argument(
        "--models",
        metavar="PATH",
        help="the folder of releases; default: FOLDER/models",
    )
    releasing.add_argument(
        "--name",
        default="",
        help="what the decisions that it scores will call the release",
    )

    parser = argparse.ArgumentParser(prog="quickhook", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def add(
        command: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = command.__name__.replace("_", "-")
        summary = command.__doc__
        added = commands.add_parser(
            name, help=summary, description=summary, parents=[common, *parents]
        )
        added.set_defaults(command=command)
        return added

    day = date.fromisoformat
    add(pull, stored).add_argument(
        "--seasons", type=int, nargs="+", help="default: all in the feed"
    )
    add(validate, stored)
    loading = add(load_rosters, stored)
    loading.add_argument(
        "--deliveries",
        required=True,
        help="folder with one CSV file or sub-folder per delivery",
    )
    loading.add_argument("--single-line", **single_line)
    add(deliveries, stored).add_argument(
        "--refused", action="store_true", help="only those that aren't mended yet"
    )
    add(train, stored, forest).add_argument(
        "--seasons", type=int, nargs="+", default=TRAINING_SEASONS
    )
    add(grow, stored, forest).add_argument(
        "--seasons", type=int, nargs="+", default=TRAINING_SEASONS
    )
    add(release, stored, releasing)
    add(link_ids, stored)
    search = add(tune, stored, forest, releasing)
    search.add_argument("--seasons", type=int, nargs="+", default=TRAINING_SEASONS)
    search.add_argument("--depths", type=int, nargs="+", default=tuning.DEPTHS)
    search.add_argument("--leaf-rows", type=int, nargs="+", default=tuning.LEAF_ROWS)
    add(promote, stored, scoring, forest)
    filling = add(backfill, stored, scoring)
    filling.add_argument("--before", type=day, required=True)
    filling.add_argument(
        "--hindsight",
        action="store_true",
        help="let later pitches give a newcomer's first form",
    )
    add(daily, stored, scoring, resumable).add_argument(
        "--run-date", type=day, default=date.today()
    )
    missed = add(catch_up, stored, scoring, resumable)
    missed.add_argument("--first", type=day, required=True)
    missed.add_argument("--last", type=day, required=True)
    add(merge, stored, late)
    add(restate, stored, scoring, late)
    rescoring = add(rescore, stored, scoring)
    rescoring.add_argument(
        "--free-choices-only",
        action="store_true",
        help="drop each pitcher's first batters",
    )
    offering = add(offer, stored)
    offering.add_argument(
        "--after", type=day, help="look only at the days after this one"
    )
    offering.add_argument(
        "--edition",
        help="a label for the new entries; default: the number of the publication",
    )
    add(send, stored).add_argument("--to", required=True, metavar="PATH")
    exporting = add(export, stored)
    exporting.add_argument("table", choices=[*HISTORIES, "corrections"])
    exporting.add_argument("--publication", type=int, help="default: the latest")
    add(unused, stored)
    streaming = add(stream, stored, scoring)
    streaming.add_argument("table", choices=STREAMS)
    streaming.add_argument("--landing", required=True)
    streaming.add_argument(
        "--every",
        metavar="INTERVAL",
        help="such as '1 minute'; default: catch up and stop",
    )
    streaming.add_argument("--files-per-batch", type=int)
    add(query).add_argument(
        "name", choices=sorted(QUERIES), metavar="NAME", help="one of: %(choices)s"
    )
    return parser

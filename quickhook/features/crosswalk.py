"""Map the sports site's pitcher ids to the league's person ids.

The two sources can only be joined by jersey number, which may be missing or wrong on any given day. Taking the most
frequent match across all days makes the mapping robust to these errors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.features.clubs import JERSEY_KEY
from quickhook.functions.expressions import aggregate, derive
from quickhook.operators.lookup import Lookup
from quickhook.session import run_concurrently
from quickhook.sources.scratch import checkpoint

_LISTING_KEY = ["player_id", "team", "roster_date"]


def id_crosswalk(listings: DataFrame, entries: DataFrame) -> DataFrame:
    """Map each `player_id` to the `person_id` whose jersey matches on the most days, breaking ties by smallest id.

    `n_days` counts the id's club-days, `n_persons` the distinct persons matched, and `n_votes` and `n_runner_up` the
    matches of the top two. `n_recovered` counts the days when the person was on that club's roster but the jerseys
    didn't match. Unmatched ids get a null `person_id`. Matches are aggregated before any shuffle by id to handle skew.
    """
    listing_jerseys, roster_jerseys = run_concurrently(
        listings.sparkSession,
        lambda: checkpoint(
            listings.filter("player_id IS NOT NULL").select("player_id", *JERSEY_KEY)
        ),
        lambda: checkpoint(entries.select("person_id", *JERSEY_KEY)),
    )
    matches = (
        listing_jerseys.distinct()
        .join(roster_jerseys, list(JERSEY_KEY))
        .select(*_LISTING_KEY, "person_id")
        .distinct()
    )
    match_counts = checkpoint(
        aggregate(matches, ["player_id", "person_id"], n="count(*)")
    )
    ranked = derive(
        match_counts,
        place="row_number() OVER (PARTITION BY player_id ORDER BY n DESC, person_id)",
    )
    best_matches = aggregate(
        ranked.filter("place <= 2"),
        ["player_id"],
        person_id="min_by(person_id, place)",
        n_votes="max(n)",
        n_runner_up="sum(n) - max(n)",
    )
    id_lookup = Lookup.of(
        best_matches.join(
            aggregate(match_counts, ["player_id"], n_persons="count(*)"), "player_id"
        )
    )
    listing_days = id_lookup.attach(
        listing_jerseys.select(*_LISTING_KEY).distinct(),
        ["player_id"],
        spread="team, roster_date",
    )
    roster_days = derive(roster_jerseys.drop("jersey").distinct(), is_on_roster="true")
    crosswalk = aggregate(
        listing_days.join(roster_days, ["person_id", "team", "roster_date"], "left"),
        id_lookup.rows.columns,
        n_days="count(*)",
        n_recovered="count(is_on_roster) - n_votes",
    )
    count_cols = ["n_days", "n_persons", "n_votes", "n_runner_up", "n_recovered"]
    return crosswalk.select("player_id", "person_id", *count_cols).fillna(0, count_cols)

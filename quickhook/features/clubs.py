"""Normalize clubs, schedules and pitching staffs from sources with inconsistent codes and formats."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quickhook.functions.expressions import aggregate, is_in
from quickhook.functions.scalars import game_id, jersey_number, upper_case
from quickhook.operators.lookup import replace_codes

# League codes of the two major leagues; all other clubs are minor league clubs.
MAJOR_LEAGUE_IDS = (103, 104)

# Position codes for starting and relief pitchers.
STARTER, RELIEVER = "SP", "RP"

# The only join key shared by the two roster sources.
JERSEY_KEY = ("team", "roster_date", "jersey")


def major_league_clubs(teams: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the major league clubs with `team_id`, `team_full_name` and the normalized code as `team`."""
    clubs = teams.filter(is_in("league_code", MAJOR_LEAGUE_IDS))
    return replace_codes(
        clubs.selectExpr("team_id", "team_full_name", "team_abbreviation AS team"),
        aliases,
        "team",
    )


def roster_entries(active_rosters: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return the league's rosters for `clubs`: one row per club, date and person, with a numeric or null jersey."""
    entries = active_rosters.join(clubs, "team_id").selectExpr(
        "team_id",
        "roster_date",
        "person_id",
        "team",
        f"{jersey_number('jersey_number')} AS jersey",
        "person_full_name",
    )
    return entries.distinct()


def pitcher_listings(
    roster_positions: DataFrame, aliases: DataFrame, *extra_cols: str
) -> DataFrame:
    """Return the sports site's distinct starters and relievers, with normalized club codes and numeric jerseys."""
    listings = roster_positions.filter(is_in("pos", (STARTER, RELIEVER))).selectExpr(
        f"{upper_case('team_abbr')} AS team",
        "roster_date",
        "nullif(player_id, '') AS player_id",
        "nullif(player_name, '') AS player_name",
        "pos",
        f"{jersey_number('jersey')} AS jersey",
        "nullif(bats, '') AS bats",
        "nullif(throws, '') AS throws",
        *extra_cols,
    )
    return replace_codes(listings, aliases, "team").distinct()


def pitching_staff(
    listings: DataFrame, entries: DataFrame, match_missing_jerseys: bool = False
) -> DataFrame:
    """Return each club's pitchers per day: a roster entry's `person_id` with the `pos` and `throws` of its listing.

    Conflicting listings resolve to the minimum `pos`, then the minimum non-null `throws`. Listings are deduplicated
    by jersey key first, which avoids a many-to-many join when several listings and players share a jersey.
    Unparseable jerseys never match, unless `match_missing_jerseys` is set, in which case they all share one number.
    """
    if match_missing_jerseys:
        listings, entries = (df.fillna(-1, ["jersey"]) for df in (listings, entries))
    deduped_listings = aggregate(
        listings,
        JERSEY_KEY,
        listing="min(struct(pos, throws IS NULL AS unknown_hand, throws))",
    )
    staff = aggregate(
        entries.join(deduped_listings, list(JERSEY_KEY)),
        ["team", "roster_date", "person_id"],
        listing="min(listing)",
    )
    return staff.selectExpr(
        "team", "roster_date", "person_id", "listing.pos", "listing.throws"
    )


def schedule_scores(schedule: DataFrame, clubs: DataFrame) -> DataFrame:
    """Return each scheduled game with its club codes, game id and final score. Unknown club names get a null code."""
    team_codes = aggregate(clubs, ["team_full_name"], team="min_by(team, team_id)")
    games = schedule.drop("game_status").distinct()
    for side in ("home", "away"):
        name_col = f"teams_{side}_team_name"
        games = games.join(
            team_codes.selectExpr(
                f"team_full_name AS {name_col}", f"team AS {side}_team"
            ),
            name_col,
            "left",
        )
    return games.selectExpr(
        "game_pk",
        "game_date",
        f"{game_id('game_date', 'home_team', 'away_team')} AS game_id",
        "home_team",
        "away_team",
        "teams_home_score AS home_score",
        "teams_away_score AS away_score",
    )


def final_scores(schedule: DataFrame) -> DataFrame:
    """Return the distinct played games in the schedule, with `home_score` and `away_score`."""
    games = schedule.selectExpr(
        "game_pk",
        "game_date",
        "teams_home_score AS home_score",
        "teams_away_score AS away_score",
    )
    return games.filter("home_score IS NOT NULL AND away_score IS NOT NULL").distinct()

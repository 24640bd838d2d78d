"""Data quality audits that detect dropped rows and mismatches between sources."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame

from quickhook.features.clubs import JERSEY_KEY, final_scores
from quickhook.features.plays import MATCHUP
from quickhook.features.slots import CLUB_DAY, members
from quickhook.functions.expressions import aggregate, derive, literal
from quickhook.functions.scalars import utc_date
from quickhook.models.inputs import level_counts
from quickhook.scoring.figures import MANDATORY_BATTERS

# Days between the game date and a pitch's publication. Feed latency is normally at most one day.
DELAY_DAYS = f"datediff({utc_date('posted_at')}, game_date)"
IS_LATE = f"{DELAY_DAYS} > 1"

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8%.
SKETCH_BITS = 14


def stage_counts(stages: Mapping[str, DataFrame]) -> DataFrame:
    """Return `n_rows` and `max_date` for each named stage, to detect dropped rows and stale sources."""

    def summarise_stage(name: str, df: DataFrame) -> DataFrame:
        date_column = "game_date" if "game_date" in df.columns else "roster_date"
        return aggregate(
            df,
            [],
            stage=literal(name),
            n_rows="count(*)",
            max_date=f"max({date_column})",
        )

    return reduce(
        DataFrame.unionByName,
        [summarise_stage(name, df) for name, df in stages.items()],
    )


def label_coverage(plays: DataFrame, logged_games: DataFrame) -> DataFrame:
    """Report whether each matchup in the feed gets a win label from the game log, and the reason if not."""
    matchups = aggregate(
        plays,
        MATCHUP,
        n_games="count(DISTINCT game_pk)",
        n_plate_appearances="count(*)",
    )
    status_expr = "CASE count_if(NOT is_doubleheader) WHEN 0 THEN 'doubleheader' WHEN 1 THEN 'labelled' ELSE 'ambiguous' END"
    label_statuses = aggregate(logged_games, MATCHUP, status=status_expr)
    return derive(
        matchups.join(label_statuses, list(MATCHUP), "left"),
        status="coalesce(status, 'not_logged')",
    )


def roster_matches(listings: DataFrame, roster_entries: DataFrame) -> DataFrame:
    """Count jersey matches between listed pitchers and roster entries per team and day, without running the join."""
    combined = listings.selectExpr(*JERSEY_KEY, "true AS is_listing").union(
        roster_entries.selectExpr(*JERSEY_KEY, "false AS is_listing")
    )
    jersey_counts = aggregate(
        combined,
        JERSEY_KEY,
        listed="count_if(is_listing)",
        active="count_if(NOT is_listing)",
    )
    return aggregate(
        jersey_counts,
        ["team", "roster_date"],
        n_listed="sum(listed)",
        n_active="sum(active)",
        n_no_jersey="sum(IF(jersey IS NULL, listed, 0))",
        n_unmatched="sum(IF(jersey IS NOT NULL AND active = 0, listed, 0))",
        n_matched="sum(IF(jersey IS NOT NULL AND active = 1, listed, 0))",
        n_ambiguous="sum(IF(jersey IS NOT NULL AND active > 1, listed, 0))",
        n_pairs_null_equal="sum(listed * active)",
    )


def score_reconciliation(pitches: DataFrame, schedule: DataFrame) -> DataFrame:
    """Reconcile each final score with the score after the game's last pitch, to detect missing or truncated feeds."""
    # Packing the pitch order into one BIGINT keeps this a hash aggregation; a struct would force a sort.
    pitch_order = "shiftleft(CAST(at_bat_number AS BIGINT), 32) + pitch_number"
    feed_scores = aggregate(
        pitches,
        ["game_pk"],
        feed_home_score=f"max_by(IF(inning_topbot = 'Top', fld_score, post_bat_score), {pitch_order})",
        feed_away_score=f"max_by(IF(inning_topbot = 'Top', post_bat_score, fld_score), {pitch_order})",
    )
    status_expr = """CASE
        WHEN feed_home_score IS NULL THEN 'no_pitches'
        WHEN feed_home_score = home_score AND feed_away_score = away_score THEN 'match'
        ELSE 'differs' END"""
    return derive(
        final_scores(schedule).join(feed_scores, "game_pk", "left"), status=status_expr
    )


def feed_delays(pitches: DataFrame) -> DataFrame:
    """Count games by season and days until their data was complete, and how many arrived over multiple days."""
    games = aggregate(
        pitches,
        ["game_year", "game_pk", "game_date"],
        begun=f"min({DELAY_DAYS})",
        days=f"max({DELAY_DAYS})",
    )
    delays = aggregate(
        games,
        ["game_year", "days"],
        n_games="count(*)",
        n_piecemeal="count_if(begun < days)",
    )
    season_sum_prefix = "sum(n_games) OVER (PARTITION BY game_year"
    return derive(
        delays,
        share_complete=f"{season_sum_prefix} ORDER BY days) / {season_sum_prefix})",
    )


def scorecard_readiness(
    schedule: DataFrame, plays: DataFrame, staff: DataFrame
) -> DataFrame:
    """Report whether each team in each scheduled game can be scored, or else the first missing input.

    `plays` must include `n_batters`. No model is required, so this can explain or anticipate a data-error notice.
    """
    team_games = schedule.selectExpr(
        "game_pk",
        "game_date",
        "game_id",
        "stack(2, 'home', home_team, 'away', away_team) AS (side, pitching_team)",
    )
    team_game_key = ["game_pk", "game_id", *CLUB_DAY]
    listed_pitchers = members(staff).selectExpr(
        *CLUB_DAY, "person_id AS pitcher", "true AS is_listed"
    )
    play_counts = aggregate(
        plays.join(listed_pitchers, [*CLUB_DAY, "pitcher"], "left"),
        team_game_key,
        n_plays="count(*)",
        n_decisions=f"count_if(is_listed AND n_batters > {MANDATORY_BATTERS})",
    )
    staff_sizes = aggregate(listed_pitchers, CLUB_DAY, n_staff="count(*)")
    joined = team_games.join(play_counts, team_game_key, "left").join(
        staff_sizes, list(CLUB_DAY), "left"
    )
    status_expr = """CASE
        WHEN game_id IS NULL THEN 'unknown_club'
        WHEN n_plays = 0 THEN 'no_plays'
        WHEN n_staff = 0 THEN 'no_staff'
        WHEN n_decisions = 0 THEN 'no_decisions'
        ELSE 'ready' END AS status"""
    count_columns = ["n_plays", "n_staff", "n_decisions"]
    return joined.fillna(0, count_columns).selectExpr(
        "game_pk", "game_date", "side", "pitching_team", *count_columns, status_expr
    )


def category_drift(training_df: DataFrame, scoring_df: DataFrame) -> DataFrame:
    """Count training and scoring rows per category level. `level_index` is null for levels unseen in training."""
    level_order = "try_cast(IF(feature = 'inning', level, NULL) AS INT), level"
    training_counts = level_counts(training_df).selectExpr(
        "feature",
        "level",
        f"row_number() OVER (PARTITION BY feature ORDER BY {level_order}) - 1 AS level_index",
        "n_rows AS n_training",
    )
    scoring_counts = level_counts(scoring_df).withColumnRenamed("n_rows", "n_scoring")
    return training_counts.join(scoring_counts, ["feature", "level"], "full").fillna(
        0, ["n_training", "n_scoring"]
    )


def season_coverage(pitches: DataFrame) -> DataFrame:
    """Count rows and approximate distinct games, players and matchups, per season and for `all`, in a single scan."""
    distinct_exprs = {
        "games": "game_pk",
        "pitchers": "pitcher",
        "batters": "batter",
        "matchups": "xxhash64(pitcher, batter)",
    }
    sketches = {
        name: f"hll_sketch_agg({expr}, {SKETCH_BITS})"
        for name, expr in distinct_exprs.items()
    }
    season_sketches = aggregate(pitches, ["game_year"], n_rows="count(*)", **sketches)
    return aggregate(
        derive(
            season_sketches, season="explode(array(CAST(game_year AS STRING), 'all'))"
        ),
        ["season"],
        n_rows="sum(n_rows)",
        **{
            f"approx_{name}": f"hll_sketch_estimate(hll_union_agg({name}))"
            for name in distinct_exprs
        },
    )

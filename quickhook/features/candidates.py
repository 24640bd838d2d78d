"""Build counterfactual candidates: every play paired with each pitcher the fielding club could have used.

There are about a dozen candidates per play, so the model input is built without sorting or shuffling most of them.
An unused reliever has the same features at every play, so their rows come directly from a join with their slot.
Window functions run only on the actual pitchers and on the non-pitching rows of those who pitch in a doubleheader.

Functions that take `Staffs` expect `plays` to be the output of `scoring_plays`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from quickhook.features.clubs import RELIEVER
from quickhook.features.form import form_with_league_fallback
from quickhook.features.rest import with_carried_rest
from quickhook.features.slots import CLUB_DAY, SIDE, Staffs, members, slots
from quickhook.functions.expressions import aggregate, derive, project
from quickhook.functions.scalars import difference_with_tolerance, flag
from quickhook.operators.lookup import Lookup
from quickhook.operators.skew import block_rows
from quickhook.sources.schemas import CANDIDATES_SCHEMA
from quickhook.sources.scratch import checkpoint

# Approximate number of play blocks per task when generating candidates or tracking their state within matchups.
TRACKED_BLOCKS = 2

_MATCHUP_KEY = ("matchup_start", "game_date")

_IS_PITCHING = flag("person_id = pitcher")
_PLATOON = flag("stand = throws")

# Pitching in one game of a doubleheader changes a person's features in the other as well.
_IS_USED_IN_MULTI_GAME_MATCHUP = "(is_used AND in_several_games)"
_IS_STATIC_RELIEVER = f"pos = '{RELIEVER}' AND NOT {_IS_USED_IN_MULTI_GAME_MATCHUP}"

_PERSON_DAY = ("person_id", "game_date", "debut", "debut_woba")


def with_staff(plays: DataFrame, staff: DataFrame) -> DataFrame:
    """Join each play to every member of the fielding club's pitching staff on that date."""
    return plays.join(members(staff), list(CLUB_DAY))


def expand(plays: DataFrame, staff: DataFrame) -> DataFrame:
    """Expand plays to one row per candidate, with `is_pitching` and `platoon` advantage but no historical features."""
    return derive(with_staff(plays, staff), is_pitching=_IS_PITCHING, platoon=_PLATOON)


def candidate_rest(plays: DataFrame, staff: DataFrame) -> DataFrame:
    """Compute rest features per candidate pitcher and date. Only outings made while listed on a staff are counted."""
    daily_staff = with_staff(
        aggregate(plays, CLUB_DAY, pitchers="collect_set(pitcher)"), staff
    )
    person_days = aggregate(
        daily_staff,
        ["person_id", "game_date"],
        pitched="bool_or(array_contains(pitchers, person_id))",
    )
    return with_carried_rest(person_days).select(
        "person_id", "game_date", "outing_date", "days_rest", "n_games_last_5"
    )


def tracked_candidates(plays: DataFrame, staffs: Staffs) -> DataFrame:
    """Return all candidates, available or not, with their forward-filled form and in-game workload."""
    tracked = _with_candidate_state(
        _join_slots_by_matchup(
            plays, slots(plays, staffs), _MatchupPartitioner.of(plays).n_tasks
        )
    )
    return derive(tracked, filled_woba="coalesce(filled_woba, debut_woba)")


def candidate_features(plays: DataFrame, staffs: Staffs) -> DataFrame:
    """Build the model input for the actual pitcher and every unused reliever at each play that has a `situation`.

    Other plays are used only to compute form. A filter on `game_date` prunes the expansion to the matching dates.
    """
    expansion = CandidateExpansion.of(plays, staffs)
    return expansion.candidates(expansion.form_sums(), hindsight=True)


@dataclass(frozen=True)
class _MatchupPartitioner:
    """Assigns whole, consecutive matchups to `n_tasks` partitions of about `n_plays` plays, so each spans few dates.

    Spark would size partitions by the shuffled plays, but each task sorts about a dozen candidates per play.
    """

    n_tasks: int
    n_plays: int

    @classmethod
    def of(cls, plays: DataFrame) -> _MatchupPartitioner:
        spark, n_plays = plays.sparkSession, plays.count()
        n_tasks = max(
            n_plays // (TRACKED_BLOCKS * block_rows(spark)) + 1,
            spark.sparkContext.defaultParallelism,
        )
        return cls(n_tasks, n_plays // n_tasks + 1)

    def deal(self, df: DataFrame) -> DataFrame:
        partition_id = f"int(pmod(matchup_start DIV {self.n_plays}, {self.n_tasks}))"
        return derive(df, _lane=partition_id).repartitionById(self.n_tasks, "_lane")

    def pairs(
        self, plays: DataFrame, slots_df: DataFrame, broadcast_slots: bool = False
    ) -> DataFrame:
        """Join each play to its side's slots, partitioning before the join to avoid shuffling the expanded rows."""
        if broadcast_slots:
            return self.deal(plays).join(slots_df.hint("broadcast"), list(SIDE))
        return self.deal(plays).join(self.deal(slots_df), [*SIDE, "_lane"])


@dataclass(frozen=True)
class CandidateExpansion:
    """Inputs for candidate generation: the season's `plays`, the `slots`, and about one `tracked` row per play."""

    plays: DataFrame
    slots: Lookup
    tracked: DataFrame
    lanes: _MatchupPartitioner

    @classmethod
    def of(
        cls, plays: DataFrame, staffs: Staffs, previous_slots: DataFrame | None = None
    ) -> CandidateExpansion:
        """Compute and checkpoint all candidate rows except those of unused relievers."""
        slot_lookup = Lookup.of(slots(plays, staffs, previous_slots))
        matchup_plays = plays.filter("matchup_in_season")
        partitioner = _MatchupPartitioner.of(matchup_plays)
        used_pairs = partitioner.pairs(
            matchup_plays, slot_lookup.rows.filter("is_used"), slot_lookup.is_small
        )
        tracked = _with_candidate_state(
            used_pairs.filter(
                f"person_id = pitcher OR {_IS_USED_IN_MULTI_GAME_MATCHUP}"
            ),
            "_lane",
        ).filter("available = 1 AND in_season")
        return cls(
            plays.filter("in_season"),
            slot_lookup,
            checkpoint(_to_model_input(tracked, "filled_woba")),
            partitioner,
        )

    def form_sums(self) -> DataFrame:
        """Return partial form aggregates for all candidates, with or without a `situation`, without expanding rows.

        Summing the rows per `person_id` and `game_date` gives the `total` of the `n_known` non-null form values, and
        `n_lacking`, the number of candidates that would need the person's `debut_woba` from their later `debut` date.
        """
        tracked_sums = self.tracked.selectExpr(
            *_PERSON_DAY,
            "coalesce(pitcher_woba, 0) AS total",
            "bigint(pitcher_woba IS NOT NULL) AS n_known",
            "bigint(pitcher_woba IS NULL) AS n_lacking",
        )
        return tracked_sums.union(self._sums_while_waiting())

    def candidates(self, form_sums: DataFrame, hindsight: bool) -> DataFrame:
        """Build the model input for the plays that have a `situation`.

        With `hindsight`, a person's first form value is backfilled to earlier dates. Without it, each date uses only
        the plays up to that date. Remaining null form values are imputed with the mean of earlier dates' `form_sums`.
        Each partition spans few dates, so the result can be written partitioned by date without another shuffle.
        """
        plays = self.plays.filter("situation IS NOT NULL")
        relievers = self.slots.sized().filter(_IS_STATIC_RELIEVER)
        # Plays are already partitioned into consecutive blocks, which a broadcast join preserves.
        pairs = (
            plays.join(relievers, list(SIDE))
            if self.slots.is_small
            else self.lanes.pairs(plays, relievers)
        )
        unused_relievers = pairs.filter("enters_at IS NULL OR play_index < enters_at")
        candidates = self.tracked.filter("game_id IS NOT NULL").unionByName(
            _to_model_input(
                unused_relievers,
                "carried_woba",
                is_pitching="0",
                pitcher_game_woba="0D",
            )
        )
        imputed_form = f"coalesce(pitcher_woba, {'debut_woba, ' if hindsight else ''}typical_woba, 0)"
        with_daily_means = candidates.join(
            _daily_mean_forms(form_sums, hindsight).hint("broadcast"),
            "game_date",
            "left",
        )
        return project(
            with_daily_means,
            CANDIDATES_SCHEMA,
            pitcher_woba=imputed_form,
            woba_diff=difference_with_tolerance(imputed_form, "batter_woba"),
        )

    def _sums_while_waiting(self) -> DataFrame:
        """Aggregate unused relievers' form using running sums over their side's plays up to when they enter."""
        league_form = form_with_league_fallback("pitcher", "NULL")
        play_events = self.plays.selectExpr(
            *SIDE, "play_index AS at", f"{league_form} AS league_woba", "1 AS play"
        )
        entry_events = self.slots.rows.filter(_IS_STATIC_RELIEVER).withColumnRenamed(
            "enters_at", "at"
        )
        running_window = f"OVER (PARTITION BY {', '.join(SIDE)} ORDER BY at NULLS LAST, play ROWS UNBOUNDED PRECEDING)"
        running_totals = derive(
            play_events.unionByName(entry_events, allowMissingColumns=True),
            league_total=f"coalesce(sum(league_woba) {running_window}, 0)",
            n_league=f"count(league_woba) {running_window}",
            n_own=f"count(play) {running_window} - count(league_woba) {running_window}",
        )
        return running_totals.filter("play IS NULL").selectExpr(
            *_PERSON_DAY,
            "league_total + coalesce(n_own * carried_woba, 0) AS total",
            "n_league + IF(carried_woba IS NULL, 0, n_own) AS n_known",
            "IF(carried_woba IS NULL, n_own, 0) AS n_lacking",
        )


def _join_slots_by_matchup(
    plays: DataFrame, slots_df: DataFrame, n_partitions: int
) -> DataFrame:
    """Join each play to its side's slots, partitioning by matchup first to avoid shuffling the expanded rows."""
    slot_aliases = {name: f"slot_{name}" for name in SIDE if name not in _MATCHUP_KEY}
    # Use BETWEEN because equality predicates would become join keys, and Spark would partition by them too.
    same_side = " AND ".join(
        f"{name} BETWEEN {alias} AND {alias}" for name, alias in slot_aliases.items()
    )
    plays, slots_df = (
        df.repartition(n_partitions, *_MATCHUP_KEY) for df in (plays, slots_df)
    )
    return plays.join(
        slots_df.withColumnsRenamed(slot_aliases), list(_MATCHUP_KEY)
    ).filter(same_side)


def _with_candidate_state(pairs: DataFrame, *partition_cols: str) -> DataFrame:
    """Add each candidate's running workload, availability and form within a matchup to the play-slot pairs.

    `pairs` is partitioned by matchup, or by coarser `partition_cols` that never split a matchup.
    """
    running_frame = "ORDER BY play_index ROWS UNBOUNDED PRECEDING"
    matchup_cols = ", ".join([*_MATCHUP_KEY, *partition_cols])
    matchup_window = f"OVER (PARTITION BY person_id, {matchup_cols} {running_frame})"
    game_window = (
        f"OVER (PARTITION BY person_id, {matchup_cols}, game_pk {running_frame})"
    )
    candidates = derive(
        pairs,
        is_pitching=_IS_PITCHING,
        own_woba="IF(person_id = pitcher, pitcher_woba, NULL)",
        n_batters_tot=f"faced_before + count_if(person_id = pitcher) {game_window}",
    )

    def mean_workload_expr(is_pitching: int) -> str:
        return f"avg(IF(is_pitching = {is_pitching}, coalesce(woba_value, 0) * n_batters_tot, NULL)) {matchup_window}"

    return derive(
        candidates,
        available=flag(
            f"is_pitching = 1 OR (pos = '{RELIEVER}' AND n_batters_tot = 0)"
        ),
        filled_woba=f"coalesce(last(own_woba, true) {matchup_window}, carried_woba)",
        pitcher_game_woba=f"IF(is_pitching = 1, {mean_workload_expr(1)}, {mean_workload_expr(0)})",
    )


def _to_model_input(
    candidates: DataFrame, form_col: str, **constants: str
) -> DataFrame:
    """Select the model columns except `woba_diff`. League fallback always uses the actual pitcher's sample size."""
    return project(
        candidates.selectExpr("*", "situation.*"),
        [
            *(name for name in CANDIDATES_SCHEMA if name != "woba_diff"),
            "debut",
            "debut_woba",
        ],
        platoon=_PLATOON,
        pitcher_woba=form_with_league_fallback("pitcher", form_col),
        batter_woba=form_with_league_fallback("batter", "batter_woba"),
        **constants,
    )


def _daily_mean_forms(form_sums: DataFrame, hindsight: bool) -> DataFrame:
    """Compute the cumulative mean form as of each date. One row per date keeps the window and the broadcast small."""
    next_day = "date_add(game_date, 1)"
    effective_date = next_day if hindsight else "coalesce(debut, game_date)"
    backfill_exprs = (
        f"{effective_date}, n_lacking * debut_woba, IF(debut IS NULL, 0, n_lacking)"
    )
    contributions = form_sums.selectExpr(
        f"stack(3, game_date, 0D, 0L, {next_day}, total, n_known, {backfill_exprs})"
    )
    daily_totals = aggregate(
        contributions.toDF("game_date", "total", "n"),
        ["game_date"],
        total="sum(total)",
        n="sum(n)",
    ).coalesce(1)
    running_window = "OVER (ORDER BY game_date ROWS UNBOUNDED PRECEDING)"
    return daily_totals.selectExpr(
        "game_date",
        f"try_divide(sum(total) {running_window}, sum(n) {running_window}) AS typical_woba",
    )

"""Declared schemas for the input feeds and the tables that the jobs maintain."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql.types import StructType

Schema = Mapping[str, str]

PITCH_KEY = ("game_pk", "at_bat_number", "pitch_number")
PITCH_KEY_SCHEMA: Schema = {
    "game_pk": "bigint",
    "at_bat_number": "int",
    "pitch_number": "int",
}

PITCHES_SCHEMA: Schema = {
    **PITCH_KEY_SCHEMA,
    "game_date": "date",
    "game_year": "int",
    "player_name": "string",
    "pitcher": "bigint",
    "batter": "bigint",
    "events": "string",
    "description": "string",
    "stand": "string",
    "p_throws": "string",
    "home_team": "string",
    "away_team": "string",
    "home_score": "int",
    "away_score": "int",
    "on_1b": "bigint",
    "on_2b": "bigint",
    "on_3b": "bigint",
    "outs_when_up": "int",
    "inning": "int",
    "inning_topbot": "string",
    "woba_value": "double",
    "bat_score": "int",
    "fld_score": "int",
    "post_bat_score": "int",
    "pitch_type": "string",
    "release_speed": "double",
    "plate_x": "double",
    "plate_z": "double",
    "des": "string",
    "posted_at": "timestamp",
}

GAME_LOG_SCHEMA: Schema = {
    "game_date": "date",
    "game_number": "int",
    "hm_tm": "string",
    "vis_tm": "string",
    "hm_runs": "int",
    "vis_runs": "int",
}

GAME_SCHEDULE_SCHEMA: Schema = {
    "game_pk": "bigint",
    "game_date": "date",
    "game_status": "string",
    "teams_away_team_name": "string",
    "teams_away_score": "int",
    "teams_home_team_name": "string",
    "teams_home_score": "int",
}

ROSTER_POSITIONS_SCHEMA: Schema = {
    "player_id": "string",
    "player_name": "string",
    "pos": "string",
    "jersey": "string",
    "bats": "string",
    "throws": "string",
    "team_abbr": "string",
    "roster_date": "date",
}

ACTIVE_ROSTERS_SCHEMA: Schema = {
    "person_id": "bigint",
    "person_full_name": "string",
    "jersey_number": "string",
    "team_id": "bigint",
    "roster_date": "date",
}

TEAMS_SCHEMA: Schema = {
    "team_id": "bigint",
    "team_full_name": "string",
    "team_abbreviation": "string",
    "league_code": "int",
}

TEAM_ALIASES_SCHEMA: Schema = {"code": "string", "canonical": "string"}

MODEL_TERMS_SCHEMA: Schema = {
    "model_name": "string",
    "term": "string",
    "estimate": "double",
}

MODEL_TREES_SCHEMA: Schema = {
    "node_id": "bigint",
    "tree_number": "int",
    "node_depth": "int",
    "kind": "string",
    "feature": "string",
    "threshold": "double",
    "left_levels": "array<string>",
    "left_id": "bigint",
    "right_id": "bigint",
    "prediction": "double",
}

FEED_SCHEMAS: Mapping[str, Schema] = {
    "pitches": PITCHES_SCHEMA,
    "game_log": GAME_LOG_SCHEMA,
    "game_schedule": GAME_SCHEDULE_SCHEMA,
    "roster_positions": ROSTER_POSITIONS_SCHEMA,
    "active_rosters": ACTIVE_ROSTERS_SCHEMA,
    "teams": TEAMS_SCHEMA,
    "team_aliases": TEAM_ALIASES_SCHEMA,
    "model_terms": MODEL_TERMS_SCHEMA,
    "model_trees": MODEL_TREES_SCHEMA,
}

ROSTER_HISTORY_SCHEMA: Schema = {
    "team_id": "bigint",
    "roster_date": "date",
    "person_id": "bigint",
    "team": "string",
    "jersey": "int",
    "person_full_name": "string",
}

CANDIDATES_SCHEMA: Schema = {
    **PITCH_KEY_SCHEMA,
    "person_id": "bigint",
    "game_date": "date",
    "game_id": "string",
    "pitching_team": "string",
    "is_pitching": "int",
    "stand": "string",
    "p_throws": "string",
    "inning": "int",
    "inning_topbot": "string",
    "state": "string",
    "score_diff": "int",
    "n_batters": "bigint",
    "new_pitcher": "int",
    "platoon": "int",
    "pitcher_woba": "double",
    "batter_woba": "double",
    "pitcher_game_woba": "double",
    "woba_diff": "double",
    "days_rest": "int",
    "n_games_last_5": "int",
    "fld_score": "int",
    "bat_score": "int",
    "runs_scored": "int",
}

DECISIONS_SCHEMA: Schema = {
    **PITCH_KEY_SCHEMA,
    "person_id": "bigint",
    "game_date": "date",
    "game_id": "string",
    "pitching_team": "string",
    "situation_id": "string",
    "n_batters": "bigint",
    "new_pitcher": "int",
    "pred_wp": "double",
    "pred_runs": "double",
    "pred_new_pitcher": "double",
    "max_wp": "double",
    "min_runs": "double",
    "wp_diff": "double",
    "runs_diff": "double",
    "runs_diff_adj": "double",
    "runs_scored": "int",
}

DECISION_HISTORY_SCHEMA: Schema = {**DECISIONS_SCHEMA, "release_name": "string"}

MESSAGES_SCHEMA: Schema = {
    "game_date": "date",
    "game_pk": "bigint",
    "status": "string",
    "message": "string",
}

OUTBOX_ENTRIES_SCHEMA: Schema = {
    "entry_id": "string",
    "game_date": "date",
    "game_pk": "bigint",
    "revision": "int",
    "edition": "string",
    "status": "string",
    "message": "string",
    "wait_seconds": "bigint",
}

CORRECTIONS_SCHEMA: Schema = {
    "game_date": "date",
    "game_pk": "bigint",
    "old_status": "string",
    "old_message": "string",
    "new_status": "string",
    "new_message": "string",
}

LISTINGS_SCHEMA: Schema = {
    "team": "string",
    "roster_date": "date",
    "player_id": "string",
    "player_name": "string",
    "pos": "string",
    "jersey": "int",
    "bats": "string",
    "throws": "string",
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a table or has the wrong type."""


def to_ddl(schema: Schema) -> str:
    """Convert the schema to a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in schema.items())


def check_schema(table: str, actual: StructType, expected: Schema) -> None:
    """Raise a `SchemaError` listing every expected column that is missing or mistyped. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        (
            f"column {name} is {actual_types[name]}, not {dtype}"
            if name in actual_types
            else f"column {name} is missing"
        )
        for name, dtype in expected.items()
        if actual_types.get(name) != dtype
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")

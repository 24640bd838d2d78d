"""DuckDB reference queries over the full feeds, defining each streaming job's output once all rows have arrived."""

from quickhook.plans.definitions import load_definition

STORED_GAMES_SQL = """
SELECT game_pk, game_date, count(*) AS n_pitches, count(*) FILTER (events <> '') AS n_plate_appearances,
       min(posted_at) AS first_posted, max(posted_at) AS last_posted
FROM (SELECT DISTINCT * FROM pitches)
GROUP BY ALL
"""

PITCHER_LINES_SQL = """
SELECT game_pk, pitcher, count(*) AS n_pitches, count(*) FILTER (events <> '') AS n_batters,
       coalesce(sum(woba_value) FILTER (events <> ''), 0) AS pitcher_game_woba,
       coalesce(sum(post_bat_score - bat_score) FILTER (events <> ''), 0)::BIGINT AS runs_allowed,
       max(inning) AS last_inning
FROM (SELECT DISTINCT * FROM pitches)
GROUP BY ALL
"""

PITCHER_FORM_SQL = f"""
SELECT pitcher, game_date AS last_game_date,
       avg(woba_value) OVER (PARTITION BY pitcher ORDER BY play_index ROWS 100 PRECEDING) AS pitcher_woba,
       count(*) OVER (PARTITION BY pitcher ORDER BY game_date RANGE INTERVAL 100 DAYS PRECEDING) AS pitcher_n_app,
       days_rest
FROM ({load_definition("ordered_plays")}) JOIN ({load_definition("pitcher_rest")}) USING (pitcher, game_date)
QUALIFY play_index = max(play_index) OVER (PARTITION BY pitcher)
"""

PITCHING_CHANGES_SQL = f"""
SELECT c.* EXCLUDE new_pitcher, inning, state, score_diff
FROM ({load_definition("pitching_changes")}) c
JOIN ({load_definition("plate_appearances")}) USING (game_pk, at_bat_number, pitch_number)
WHERE new_pitcher = 1
"""

LABELLED_PLAYS_SQL = """
SELECT DISTINCT game_pk, at_bat_number, pitch_number, game_date,
       teams_home_score AS final_home_score, teams_away_score AS final_away_score,
       CASE WHEN inning_topbot = 'Top' THEN teams_home_score > teams_away_score
            ELSE teams_away_score >= teams_home_score END::INT AS win
FROM pitches JOIN game_schedule USING (game_pk, game_date)
WHERE events <> '' AND teams_home_score IS NOT NULL AND teams_away_score IS NOT NULL
"""

CURRENT_ROSTER_SQL = """
SELECT team_id, person_id, min(roster_date) OVER (PARTITION BY team_id, person_id) AS first_date,
       roster_date AS last_date, person_full_name, jersey_number,
       roster_date = max(roster_date) OVER (PARTITION BY team_id) AS is_current
FROM active_rosters
QUALIFY row_number() OVER (PARTITION BY team_id, person_id ORDER BY roster_date DESC) = 1
"""

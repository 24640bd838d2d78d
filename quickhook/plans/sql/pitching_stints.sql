-- uses: ordered_plays
WITH islands AS (
    SELECT *, row_number() OVER (PARTITION BY game_pk, pitching_team ORDER BY play_index)
            - row_number() OVER (PARTITION BY game_pk, pitching_team, pitcher ORDER BY play_index) AS island
    FROM ordered_plays
)
SELECT game_pk, pitching_team,
       (row_number() OVER (PARTITION BY game_pk, pitching_team ORDER BY min(play_index)))::INT AS stint_number, pitcher,
       arg_min(inning, play_index) AS entry_inning, arg_min(state, play_index) AS entry_state,
       arg_min(score_diff, play_index) AS entry_score_diff,
       count(*) AS n_batters, sum(runs_scored)::BIGINT AS runs_allowed, avg(woba_value) AS mean_woba
FROM islands
GROUP BY game_pk, pitching_team, pitcher, island

WITH last_pitches AS (
    SELECT game_pk,
           CASE WHEN inning_topbot = 'Top' THEN fld_score ELSE post_bat_score END AS feed_home_score,
           CASE WHEN inning_topbot = 'Top' THEN post_bat_score ELSE fld_score END AS feed_away_score
    FROM pitches
    QUALIFY row_number() OVER (PARTITION BY game_pk ORDER BY at_bat_number DESC, pitch_number DESC) = 1
)
SELECT DISTINCT game_pk, game_date, teams_home_score AS home_score, teams_away_score AS away_score,
       feed_home_score, feed_away_score,
       CASE WHEN feed_home_score IS NULL THEN 'no_pitches'
            WHEN feed_home_score = teams_home_score AND feed_away_score = teams_away_score THEN 'match'
            ELSE 'differs' END AS status
FROM game_schedule LEFT JOIN last_pitches USING (game_pk)
WHERE teams_home_score IS NOT NULL AND teams_away_score IS NOT NULL

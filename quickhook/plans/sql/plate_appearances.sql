WITH cleaned AS (
    SELECT DISTINCT p.* REPLACE (
        coalesce(h.canonical, home_team) AS home_team, coalesce(a.canonical, away_team) AS away_team
    )
    FROM pitches p
    LEFT JOIN team_aliases h ON h.code = p.home_team
    LEFT JOIN team_aliases a ON a.code = p.away_team
    WHERE events IS NOT NULL AND events <> ''
)
SELECT game_pk, at_bat_number, pitch_number, game_date, game_year,
       month(game_date)::INT AS game_month,
       strftime(game_date, '%Y%m%d') || '_' || home_team || '_' || away_team AS game_id,
       home_team, away_team,
       CASE WHEN inning_topbot = 'Top' THEN home_team ELSE away_team END AS pitching_team,
       pitcher, batter, stand, p_throws, least(inning, 10) AS inning, inning_topbot,
       concat(outs_when_up, (on_1b IS NOT NULL)::INT, (on_2b IS NOT NULL)::INT, (on_3b IS NOT NULL)::INT) AS state,
       bat_score, fld_score, fld_score - bat_score AS score_diff,
       (stand = p_throws)::INT AS platoon, post_bat_score - bat_score AS runs_scored, woba_value
FROM cleaned

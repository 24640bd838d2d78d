-- uses: best_alternative, serving_plays
SELECT pitching_team, best_person_id AS person_id,
       count(DISTINCT game_pk) AS n_games, count(*) AS n_plays, sum(runs_saved) AS runs_saved
FROM best_alternative JOIN serving_plays USING (game_pk, at_bat_number, pitch_number)
WHERE n_batters > 3 AND runs_saved > 0
GROUP BY ALL

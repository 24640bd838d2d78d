-- uses: tree_votes
SELECT game_pk, at_bat_number, pitch_number, person_id, is_pitching, avg(vote) AS pred_runs
FROM tree_votes
GROUP BY ALL

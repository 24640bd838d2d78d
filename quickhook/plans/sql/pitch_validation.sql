SELECT DISTINCT game_pk, at_bat_number, pitch_number, game_date,
       concat_ws(',',
           CASE WHEN outs_when_up NOT IN (0, 1, 2) THEN 'outs' END,
           CASE WHEN inning < 1 OR inning_topbot NOT IN ('Top', 'Bot') THEN 'inning' END,
           CASE WHEN stand NOT IN ('L', 'R') OR p_throws NOT IN ('L', 'R') THEN 'hand' END,
           CASE WHEN bat_score < 0 OR fld_score < 0 OR post_bat_score < bat_score THEN 'score' END,
           CASE WHEN game_year <> year(game_date) THEN 'year' END) AS reasons
FROM pitches
WHERE reasons <> ''

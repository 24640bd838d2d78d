-- uses: best_alternative, tree_votes
WITH savings AS (
    SELECT plays.*, actual.vote - other.vote AS saved
    FROM best_alternative AS plays
    JOIN tree_votes AS actual
      ON (actual.game_pk, actual.at_bat_number, actual.pitch_number, actual.person_id)
       = (plays.game_pk, plays.at_bat_number, plays.pitch_number, plays.pitcher)
    JOIN tree_votes AS other
      ON (other.game_pk, other.at_bat_number, other.pitch_number, other.person_id, other.tree_number)
       = (plays.game_pk, plays.at_bat_number, plays.pitch_number, plays.best_person_id, actual.tree_number)
    WHERE runs_saved IS NOT NULL
)
SELECT game_pk, at_bat_number, pitch_number, pitcher, best_person_id, runs_saved, count(*)::INT AS n_trees,
       count(*) FILTER (saved > 0)::INT AS n_for_switch, count(*) FILTER (saved < 0)::INT AS n_against_switch,
       stddev_samp(saved) / sqrt(count(*)) AS standard_error
FROM savings
GROUP BY ALL

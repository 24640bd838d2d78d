-- uses: candidate_inputs
WITH summands AS (
    SELECT game_pk, at_bat_number, pitch_number, person_id, is_pitching, model_name,
           estimate * CASE
               WHEN term LIKE '%=%' THEN (texts[split_part(term, '=', 1)] = split_part(term, '=', 2))::INT
               WHEN term LIKE '%:%' THEN numbers[split_part(term, ':', 1)] * numbers[split_part(term, ':', 2)]
               ELSE numbers[term] END AS summand
    FROM candidate_inputs, model_terms
),
probabilities AS (
    SELECT * EXCLUDE summand, CASE WHEN count(summand) = count(*) THEN 1 / (1 + exp(-fsum(summand))) END AS probability
    FROM summands
    GROUP BY ALL
)
SELECT game_pk, at_bat_number, pitch_number, person_id, is_pitching,
       max(probability) FILTER (model_name = 'win') AS pred_wp,
       max(probability) FILTER (model_name = 'change') AS pred_new_pitcher
FROM probabilities
GROUP BY ALL

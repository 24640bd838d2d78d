-- uses: play_candidates
WITH listed AS (
    SELECT person_id, game_date, max(is_pitching) AS pitched FROM play_candidates WHERE game_year = 2023 GROUP BY ALL
),
outings AS (
    SELECT person_id, game_date AS outing_date,
           least(coalesce(game_date - lag(game_date) OVER own, 5), 5) AS days_rest,
           count(*) OVER (own RANGE INTERVAL 5 DAYS PRECEDING) - 1 AS n_games_last_5
    FROM listed
    WHERE pitched = 1
    WINDOW own AS (PARTITION BY person_id ORDER BY game_date)
)
SELECT l.person_id, game_date, outing_date,
       coalesce(days_rest, 5)::INT AS days_rest, coalesce(n_games_last_5, 0)::INT AS n_games_last_5
FROM listed l ASOF LEFT JOIN outings o ON l.person_id = o.person_id AND game_date >= outing_date

-- uses: plate_appearances
SELECT pitcher, game_date, count(*) AS n_batters_day,
       least(coalesce(game_date - lag(game_date) OVER outings, 5), 5)::INT AS days_rest,
       (count(*) OVER (outings RANGE INTERVAL 5 DAYS PRECEDING) - 1)::INT AS n_games_last_5
FROM plate_appearances
GROUP BY pitcher, game_date
WINDOW outings AS (PARTITION BY pitcher ORDER BY game_date)

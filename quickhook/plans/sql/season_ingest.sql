WITH calendar AS (
    SELECT season, make_date(season, 3, 20) + unnest(range(229))::INT AS game_date
    FROM (SELECT DISTINCT year(game_date)::INT AS season FROM pitches)
),
pulled AS (SELECT game_date, count(*) AS n FROM pitches GROUP BY ALL),
kept AS (
    SELECT game_date, count(*) AS n, count(DISTINCT game_pk) AS games FROM (SELECT DISTINCT * FROM pitches) GROUP BY ALL
)
SELECT season, game_date,
       coalesce(pulled.n, 0) AS n_pulled, coalesce(kept.n, 0) AS n_stored, coalesce(games, 0) AS n_games
FROM calendar LEFT JOIN pulled USING (game_date) LEFT JOIN kept USING (game_date)

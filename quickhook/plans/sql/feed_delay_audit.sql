WITH games AS (
    SELECT game_year, count(DISTINCT posted_on) > 1 AS piecemeal, (max(posted_on) - game_date)::INT AS days
    FROM (SELECT *, make_timestamp(epoch_us(posted_at))::DATE AS posted_on FROM pitches)
    GROUP BY game_year, game_pk, game_date
)
SELECT game_year, days, count(*) AS n_games, count(*) FILTER (piecemeal) AS n_piecemeal, share_complete
FROM (SELECT *, cume_dist() OVER (PARTITION BY game_year ORDER BY days) AS share_complete FROM games)
GROUP BY ALL

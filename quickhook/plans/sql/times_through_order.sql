-- uses: ordered_plays
WITH turns AS (
    SELECT game_year, woba_value,
           least(row_number() OVER (PARTITION BY game_pk, pitching_team, pitcher, batter ORDER BY play_index), 4) AS turn,
           avg(woba_value) OVER (PARTITION BY game_year, pitcher) AS usual_woba
    FROM ordered_plays
)
SELECT game_year, turn::INT AS turn, count(*) AS n_plays, avg(woba_value) AS mean_woba,
       avg(woba_value - usual_woba) AS excess_woba
FROM turns
GROUP BY ALL

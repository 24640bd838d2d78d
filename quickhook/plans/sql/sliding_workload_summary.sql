WITH outings AS (
    SELECT pitcher, game_date, count(*) AS n_pitches FROM (SELECT DISTINCT * FROM pitches) GROUP BY ALL
)
SELECT pitcher, game_date, n_pitches,
       (sum(n_pitches) OVER (own RANGE INTERVAL 5 DAYS PRECEDING))::BIGINT AS sum_5_days,
       median(n_pitches) OVER (own RANGE INTERVAL 100 DAYS PRECEDING) AS median_100_days,
       max(n_pitches) OVER (own ROWS 5 PRECEDING) AS max_6_outings
FROM outings
WINDOW own AS (PARTITION BY pitcher ORDER BY game_date)

-- uses: pitching_staff, pitcher_rest
SELECT team, roster_date, person_id, max(game_date) AS last_outing,
       least(coalesce(roster_date - max(game_date), 5), 5)::INT AS days_rest,
       (count(*) FILTER (game_date >= roster_date - 5))::INT AS n_games_last_5,
       coalesce(sum(n_batters_day) FILTER (game_date >= roster_date - 5), 0)::BIGINT AS n_batters_last_5
FROM pitching_staff LEFT JOIN pitcher_rest ON pitcher = person_id AND game_date < roster_date
GROUP BY team, roster_date, person_id

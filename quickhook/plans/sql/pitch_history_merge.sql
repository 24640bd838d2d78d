SELECT game_date, count(*) AS n_pitches, count(DISTINCT game_pk) AS n_games,
       count(*) FILTER (make_timestamp(epoch_us(posted_at))::DATE > game_date + 1) AS n_late,
       max(posted_at) AS last_posted
FROM (SELECT DISTINCT * FROM pitches)
GROUP BY game_date

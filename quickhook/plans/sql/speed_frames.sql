SELECT pitcher, pitch_type, game_date, len(speeds) AS n_day, list_avg(speeds) AS day_speed,
       list_sort(flatten(list(speeds) OVER (PARTITION BY pitcher, pitch_type ORDER BY game_date
                                            RANGE INTERVAL 100 DAYS PRECEDING))) AS frame
FROM (SELECT pitcher, pitch_type, game_date, list(release_speed) AS speeds
      FROM (SELECT DISTINCT game_pk, at_bat_number, pitch_number, pitcher, pitch_type, game_date, release_speed
            FROM pitches
            WHERE release_speed IS NOT NULL)
      GROUP BY ALL)

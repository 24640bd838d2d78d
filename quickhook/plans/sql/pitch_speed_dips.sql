-- uses: speed_frames
SELECT * EXCLUDE (frame), len(frame) AS n_frame, list_avg(frame) AS mean_speed,
       list_stddev_pop(frame) AS speed_deviation,
       list_aggregate(frame, 'quantile_cont', 0.25) AS lower_quartile,
       list_aggregate(frame, 'quantile_cont', 0.75) AS upper_quartile,
       CASE WHEN n_frame > n_day AND speed_deviation > 1e-9
            THEN (day_speed - mean_speed) / speed_deviation * sqrt(n_day * (n_frame - 1) / (n_frame - n_day))
       END AS z_score
FROM speed_frames

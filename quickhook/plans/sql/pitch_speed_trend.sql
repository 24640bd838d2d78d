-- uses: speed_frames
SELECT * EXCLUDE (frame), len(frame) AS n_frame, list_avg(frame) AS mean_speed, list_median(frame) AS median_speed,
       list_avg(frame[n_frame // 10 + 1 : n_frame - n_frame // 10]) AS trimmed_speed
FROM speed_frames

-- uses: daily_run_restart
WITH views AS (
    SELECT moment, table_name, (SELECT max(game_date) FROM pitches) AS day
    FROM unnest(['start', 'failed', 'pending', 'published', 'held']) AS moments(moment),
         unnest(['rosters', 'pitches', 'candidates', 'decisions', 'messages']) AS tables(table_name)
)
SELECT moment, views.table_name, coalesce(sum(stored.n_rows), 0)::BIGINT AS n_rows,
       coalesce(sum(stored.n_rows) FILTER (row_date = day), 0)::BIGINT AS n_day, max(row_date) AS last_date
FROM views LEFT JOIN daily_run_restart AS stored
  ON stored.table_name = views.table_name AND (moment = 'published' OR row_date <> day)
GROUP BY ALL

WITH as_text AS (SELECT game_year AS season, COLUMNS(*)::VARCHAR FROM pitches)
SELECT season AS game_year, column_name, count(*) AS n_rows,
       count(*) FILTER (cell IS NULL) AS n_null, count(*) FILTER (cell = '') AS n_empty
FROM as_text UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE season)))
GROUP BY season, column_name

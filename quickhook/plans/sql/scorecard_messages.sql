-- uses: game_scorecards
SELECT game_pk, game_date, status,
       left(concat_ws(chr(10),
           strftime(game_date, '%b %-d, %Y'),
           coalesce(away_team, 'NA') || ' @ ' || coalesce(home_team, 'NA'),
           '',
           'Final Score: ' || coalesce(away_score::VARCHAR, 'NA') || ' - ' || coalesce(home_score::VARCHAR, 'NA'),
           '',
           CASE WHEN status = 'ok' THEN '' ELSE 'Error in data source. Scorecard not available.' END,
           away_team || ' xRuns Lost: ' || rtrim(rtrim(away_runs_lost::VARCHAR, '0'), '.')
               || ' (Percentile: ' || coalesce(away_percentile::VARCHAR, 'NA') || '%)',
           home_team || ' xRuns Lost: ' || rtrim(rtrim(home_runs_lost::VARCHAR, '0'), '.')
               || ' (Percentile: ' || coalesce(home_percentile::VARCHAR, 'NA') || '%)'
       ), 278) AS message
FROM game_scorecards

-- uses: scorecard_messages
SELECT game_date, game_pk, status, message
FROM scorecard_messages
WHERE game_date = (SELECT max(game_date) FROM pitches)

-- uses: pitcher_listings, roster_history_update
SELECT team, roster_date, person_id, pos, throws
FROM pitcher_listings JOIN roster_history_update USING (team, roster_date, jersey)
QUALIFY row_number() OVER (PARTITION BY team, roster_date, person_id ORDER BY pos, throws NULLS LAST) = 1

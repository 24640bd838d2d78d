-- uses: pitcher_listings, roster_history_update
WITH listed AS (SELECT DISTINCT player_id, team, roster_date FROM pitcher_listings WHERE player_id IS NOT NULL),
ballots AS (
    SELECT DISTINCT player_id, team, roster_date, person_id
    FROM pitcher_listings JOIN roster_history_update USING (team, roster_date, jersey)
),
elected AS (
    SELECT player_id, first(person_id ORDER BY n DESC, person_id) AS person_id, list(n ORDER BY n DESC) AS votes
    FROM (SELECT player_id, person_id, count(*) AS n FROM ballots GROUP BY ALL)
    GROUP BY ALL
),
recovered AS (
    SELECT player_id, count(*) AS n
    FROM listed JOIN elected USING (player_id)
    SEMI JOIN roster_history_update USING (team, roster_date, person_id)
    ANTI JOIN ballots USING (player_id, team, roster_date, person_id)
    GROUP BY ALL
)
SELECT player_id, person_id, n_days, coalesce(len(votes), 0) AS n_persons, coalesce(votes[1], 0) AS n_votes,
       coalesce(votes[2], 0) AS n_runner_up, coalesce(n, 0) AS n_recovered
FROM (SELECT player_id, count(*) AS n_days FROM listed GROUP BY ALL)
LEFT JOIN elected USING (player_id)
LEFT JOIN recovered USING (player_id)

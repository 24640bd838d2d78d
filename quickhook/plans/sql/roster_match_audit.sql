-- uses: pitcher_listings, roster_history_update
WITH wearers AS (
    SELECT l.*, count(*) FILTER (e.jersey = l.jersey) AS n_equal,
           count(person_id) FILTER (e.jersey IS NOT DISTINCT FROM l.jersey) AS n_alike
    FROM pitcher_listings l LEFT JOIN roster_history_update e USING (team, roster_date)
    GROUP BY ALL
),
listed AS (
    SELECT team, roster_date, count(*) AS n_listed, count(*) FILTER (jersey IS NULL) AS n_no_jersey,
           count(jersey) FILTER (n_equal = 0) AS n_unmatched, count(*) FILTER (n_equal = 1) AS n_matched,
           count(*) FILTER (n_equal > 1) AS n_ambiguous, sum(n_alike)::BIGINT AS n_pairs
    FROM wearers
    GROUP BY ALL
),
active AS (SELECT team, roster_date, count(*) AS n_active FROM roster_history_update GROUP BY ALL)
SELECT team, roster_date, coalesce(n_listed, 0) AS n_listed, coalesce(n_active, 0) AS n_active,
       coalesce(n_no_jersey, 0) AS n_no_jersey, coalesce(n_unmatched, 0) AS n_unmatched,
       coalesce(n_matched, 0) AS n_matched, coalesce(n_ambiguous, 0) AS n_ambiguous,
       coalesce(n_pairs, 0) AS n_pairs_null_equal
FROM listed FULL JOIN active USING (team, roster_date)

-- uses: training_table_build, candidate_features
WITH pooled AS (
    SELECT true AS in_training, state, inning::VARCHAR AS inning, inning_topbot, stand, p_throws
    FROM training_table_build
    UNION ALL SELECT false, state, inning::VARCHAR, inning_topbot, stand, p_throws FROM candidate_features
),
counted AS (
    SELECT feature, "level", count(*) FILTER (in_training) AS n_training, count(*) FILTER (NOT in_training) AS n_scoring
    FROM pooled UNPIVOT ("level" FOR feature IN (state, inning, inning_topbot, stand, p_throws))
    GROUP BY ALL
)
SELECT feature, "level",
       CASE WHEN n_training > 0 THEN row_number() OVER (
           PARTITION BY feature, n_training > 0 ORDER BY CASE WHEN feature = 'inning' THEN "level"::INT END, "level"
       ) - 1 END::INT AS level_index,
       n_training, n_scoring
FROM counted

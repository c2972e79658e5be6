WITH versions AS (
    SELECT * EXCLUDE (loaded_at), count(*) AS n, min(loaded_at) AS oldest, max(loaded_at) AS newest
    FROM user_features
    WHERE user_uuid IS NOT NULL AND ds IS NOT NULL
    GROUP BY ALL
)
SELECT
    user_uuid,
    ds,
    sum(n)::BIGINT AS n_rows,
    count(*) AS n_versions,
    min(oldest) AS first_loaded_at,
    max(newest) AS last_loaded_at
FROM versions
GROUP BY user_uuid, ds
HAVING n_rows >= 2

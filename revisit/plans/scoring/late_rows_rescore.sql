-- uses: ranked_scores
WITH timed AS (
    SELECT *, loaded_at <= try_cast(ds AS DATE) + INTERVAL 50 HOURS AS on_time
    FROM ranked_scores
    WHERE model_age = 1
), compared AS (
    SELECT
        *,
        least(
            9, 10 * (rank() OVER by_score - 1) // greatest(1, count(*) OVER together - 1)
        ) AS first_decile
    FROM timed
    WINDOW
        together AS (PARTITION BY ds, on_time),
        by_score AS (PARTITION BY ds, on_time ORDER BY positive_probability)
)
SELECT
    ds,
    count(*) FILTER (on_time) AS n_first,
    count(*) AS n_final,
    n_final > n_first AS rewritten,
    count(*) FILTER (on_time AND first_decile != prob_decile) AS n_moved
FROM compared
GROUP BY ds

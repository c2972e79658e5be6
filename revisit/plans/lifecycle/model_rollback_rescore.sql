-- uses: ranked_scores
WITH candidates AS (
    SELECT
        *,
        min(model_age) FILTER (retrain_date <= try_cast(ds AS DATE) + 2) OVER same_day AS due_age,
        due_age = 1 AND (SELECT count(*) FROM saved_models) > 1 AS rewritten
    FROM ranked_scores
    WINDOW same_day AS (PARTITION BY ds)
)
SELECT
    ds,
    prob_decile,
    retrain_date,
    rewritten,
    count(*) AS n_rows,
    avg(positive_probability) AS mean_probability
FROM candidates
WHERE model_age = due_age + rewritten::INTEGER
GROUP BY ALL

-- uses: ranked_scores
WITH paired AS (
    SELECT
        max(prob_decile) FILTER (model_age = 2) AS old_decile,
        max(prob_decile) FILTER (model_age = 1) AS new_decile,
        max(positive_probability) FILTER (model_age = 2) AS old_probability,
        max(positive_probability) FILTER (model_age = 1) AS new_probability,
        min(prediction) != max(prediction) AS changed
    FROM ranked_scores
    WHERE model_age <= 2
    GROUP BY row_id, match_id
    HAVING count(*) = 2
)
SELECT
    old_decile,
    new_decile,
    count(*) AS n_rows,
    count(*) FILTER (changed) AS n_prediction_changed,
    avg(old_probability) AS mean_old_probability,
    avg(new_probability) AS mean_new_probability
FROM paired
GROUP BY old_decile, new_decile

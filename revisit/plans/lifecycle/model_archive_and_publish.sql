-- uses: model_scores
WITH stored AS (
    SELECT retrain_date, lead(retrain_date) OVER (ORDER BY retrain_date) AS replaced_on
    FROM saved_models
)
SELECT
    'lrModel' || coalesce(strftime(replaced_on, '_%Y%m%d'), '') AS model_name,
    retrain_date,
    replaced_on IS NULL AS is_live,
    count(margin) AS n_rows,
    count(*) FILTER (positive_probability > 0.5) AS n_positive,
    avg(positive_probability) AS mean_probability
FROM stored
LEFT JOIN model_scores USING (retrain_date)
GROUP BY retrain_date, replaced_on

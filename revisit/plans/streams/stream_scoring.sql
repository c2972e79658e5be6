-- uses: ranked_scores
SELECT user_uuid, ds, loaded_at, prediction, positive_probability
FROM ranked_scores
WHERE model_age = 1

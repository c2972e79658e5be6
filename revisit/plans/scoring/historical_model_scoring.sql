-- uses: ranked_scores
SELECT user_uuid, ds, retrain_date, prediction, positive_probability, prob_decile
FROM ranked_scores
WHERE retrain_date <= try_cast(ds AS DATE) + 2
QUALIFY retrain_date = max(retrain_date) OVER (PARTITION BY ds)

-- The row loaded last for each eligible user and day, scored by the live model.
-- uses: model_scores, eligible_users
SELECT *
FROM model_scores
WHERE model_age = 1
    AND valid_day
    AND has_user
    AND sends_30d > 0
    AND user_uuid IN (SELECT consumer_id FROM eligible_users)
QUALIFY row_number() OVER (
    PARTITION BY user_uuid, ds ORDER BY loaded_at DESC, margin DESC, sends_30d DESC
) = 1

-- uses: model_scores
WITH user_days AS (
    SELECT user_uuid, ds, positive_probability
    FROM model_scores
    WHERE model_age = 1 AND valid_day AND has_user
    QUALIFY row_number() OVER (
        PARTITION BY user_uuid, ds ORDER BY loaded_at DESC, positive_probability DESC
    ) = 1
)
SELECT
    *,
    lag(ds) OVER days AS previous_ds,
    lag(positive_probability) OVER days AS previous_probability,
    coalesce(previous_probability > 0.5 AND positive_probability <= 0.5, false) AS cooled_off
FROM user_days
WINDOW days AS (PARTITION BY user_uuid ORDER BY ds)
QUALIFY lead(ds) OVER days IS NULL

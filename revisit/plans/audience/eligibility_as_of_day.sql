-- uses: valid_day_rows, eligible_users
WITH user_days AS (
    SELECT DISTINCT user_uuid, ds FROM valid_day_rows WHERE user_uuid IS NOT NULL
), person_days AS (
    SELECT
        user_uuid,
        ds,
        EXISTS (
            FROM dim_subscriber_history
            WHERE user_key = true_user_key
                AND status = 'active'
                AND replace(ds, '-', '')::INTEGER
                    BETWEEN valid_date_start_key AND valid_date_end_key
        ) AS subscribed,
        EXISTS (
            FROM dim_rested_sub_history
            WHERE user_key = true_user_key
                AND rested_ind = 1
                AND ds BETWEEN valid_date_start AND valid_date_end
        ) AS rested
    FROM user_days
    LEFT JOIN active_accounts ON consumer_id = user_uuid
)
SELECT
    user_uuid,
    ds,
    bool_or(subscribed) AS was_subscribed,
    bool_or(rested) AS was_rested,
    bool_or(subscribed AND NOT rested) AS was_eligible,
    user_uuid IN (SELECT consumer_id FROM eligible_users) AS eligible_now
FROM person_days
GROUP BY user_uuid, ds

-- uses: eligible_users
SELECT DISTINCT
    uuid AS consumer_id,
    CASE
        WHEN uuid IN (SELECT consumer_id FROM subscribed_accounts) THEN 'rested'
        WHEN uuid IN (SELECT consumer_id FROM active_accounts) THEN 'not_subscribed'
        WHEN uuid IN (SELECT uuid FROM dim_user WHERE current_ind = 1 AND status = 'active')
            THEN 'other_brand'
        WHEN uuid IN (SELECT uuid FROM dim_user WHERE current_ind = 1) THEN 'not_active'
        ELSE 'no_current_record'
    END AS reason
FROM dim_user
WHERE uuid IS NOT NULL AND uuid NOT IN (SELECT consumer_id FROM eligible_users)

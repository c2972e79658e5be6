-- uses: valid_day_rows, eligible_users
WITH judged AS (
    SELECT ds, coalesce(user_uuid, 'U') AS id, sends_30d > 0 AS mailed FROM valid_day_rows
)
SELECT
    ds,
    count(*) AS n_rows,
    count(*) FILTER (mailed) AS n_mailed,
    count(*) FILTER (mailed AND id IN (SELECT consumer_id FROM active_accounts)) AS n_active,
    count(*) FILTER (mailed AND id IN (SELECT consumer_id FROM subscribed_accounts))
        AS n_subscribed,
    count(*) FILTER (mailed AND matches > 0) AS n_eligible,
    coalesce(sum(matches) FILTER (mailed), 0)::BIGINT AS n_scored
FROM judged
LEFT JOIN (SELECT consumer_id AS id, count(*) AS matches FROM eligible_users GROUP BY 1) USING (id)
GROUP BY ds

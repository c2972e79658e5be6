-- uses: prepared_rows, eligible_users
SELECT
    consumer_id,
    CASE WHEN bool_or(ds = '2024-03-02') THEN 'not_mailed' ELSE 'no_features' END AS reason,
    max(ds) FILTER (valid_day AND ds < '2024-03-02' AND sends_30d > 0) AS last_scored_ds
FROM (SELECT DISTINCT consumer_id FROM eligible_users)
LEFT JOIN prepared_rows ON user_uuid = consumer_id
GROUP BY consumer_id
HAVING count(*) FILTER (ds = '2024-03-02' AND sends_30d > 0) = 0

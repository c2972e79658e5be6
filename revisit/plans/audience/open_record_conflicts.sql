WITH open_records(source_table, record_id, state) AS (
    SELECT 'dim_user', uuid, status FROM dim_user WHERE current_ind = 1
    UNION ALL
    SELECT 'dim_subscriber_history', user_key::VARCHAR, status
    FROM dim_subscriber_history
    WHERE valid_date_end_key = 99991231
    UNION ALL
    SELECT 'dim_rested_sub_history', user_key::VARCHAR, rested_ind::VARCHAR
    FROM dim_rested_sub_history
    WHERE valid_date_end = '9999-12-31'
)
SELECT
    source_table,
    record_id,
    count(*) AS n_open,
    count(DISTINCT state) + bool_or(state IS NULL)::BIGINT AS n_states
FROM open_records
WHERE record_id IS NOT NULL
GROUP BY source_table, record_id
HAVING count(*) >= 2

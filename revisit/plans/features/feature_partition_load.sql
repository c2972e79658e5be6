-- uses: measure_gaps
SELECT
    coalesce(ds, 'U') AS ds,
    CASE
        WHEN NOT valid_day THEN 'bad_ds'
        WHEN user_uuid IS NULL OR user_uuid = '' THEN 'no_user'
        ELSE 'loaded'
    END AS disposition,
    count(*) AS n_rows,
    count(DISTINCT user_uuid) AS n_users,
    sum(n_null)::BIGINT AS n_null_measures
FROM measure_gaps
GROUP BY 1, 2

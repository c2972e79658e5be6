-- uses: measure_gaps
SELECT
    CASE WHEN valid_day THEN ds ELSE 'invalid' END AS ds,
    date_trunc('hour', loaded_at) AS arrival_hour,
    count(*) AS n_rows,
    count(*) FILTER (sends_30d > 0) AS n_mailed,
    count(*) FILTER (n_null = 39) AS n_blank,
    count(*) FILTER (valid_day AND loaded_at > try_cast(ds AS DATE) + INTERVAL 50 HOURS) AS n_late
FROM measure_gaps
GROUP BY 1, 2

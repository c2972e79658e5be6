-- uses: user_deciles
WITH moves AS (
    SELECT
        coalesce(later.day, earlier.day + 1) AS day,
        coalesce(earlier.decile, -1) AS from_decile,
        coalesce(later.decile, -1) AS to_decile
    FROM user_deciles AS earlier
    FULL JOIN user_deciles AS later
        ON later.user_uuid = earlier.user_uuid AND later.day = earlier.day + 1
)
SELECT
    day::VARCHAR AS ds,
    from_decile,
    to_decile,
    count(*) AS n_users,
    count(*) / sum(count(*)) OVER (PARTITION BY day, from_decile) AS from_share
FROM moves
WHERE day IN (SELECT day FROM user_deciles) AND day - 1 IN (SELECT day FROM user_deciles)
GROUP BY day, from_decile, to_decile

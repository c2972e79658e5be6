-- uses: user_deciles
WITH marked AS (
    SELECT *, coalesce(lag(day) OVER days != day - 1 OR lag(decile) OVER days != decile, true) AS new
    FROM user_deciles
    WINDOW days AS (PARTITION BY user_uuid ORDER BY day)
), numbered AS (
    SELECT *, sum(new::INTEGER) OVER (PARTITION BY user_uuid ORDER BY day) AS spell FROM marked
)
SELECT
    user_uuid,
    min(day)::VARCHAR AS start_ds,
    max(day)::VARCHAR AS end_ds,
    decile AS prob_decile,
    count(*) AS n_days,
    max(day) = (SELECT max(day) FROM user_deciles) AS is_current
FROM numbered
GROUP BY user_uuid, spell, decile

-- uses: score_backfill
SELECT
    ds,
    prob_decile,
    count(*) AS n_rows,
    count(DISTINCT user_uuid) AS n_users,
    min(positive_probability) AS min_probability,
    max(positive_probability) AS max_probability
FROM score_backfill
GROUP BY ds, prob_decile

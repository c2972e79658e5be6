-- uses: score_unique_users
SELECT
    user_uuid,
    max(ds) AS last_scored_ds,
    count(*) AS n_days,
    floor(avg(prob_decile))::BIGINT AS usual_decile,
    ceil(arg_max(sends_30d, ds) * 7 / 30)::BIGINT AS current_sends,
    [1, 1, 2, 2, 3, 3, 4, 5, 6, 7][usual_decile + 1] AS target_sends,
    least(current_sends + 2, greatest(current_sends - 2, target_sends)) AS planned_sends
FROM score_unique_users
JOIN (SELECT user_uuid, ds, sends_30d FROM latest_scores) USING (user_uuid, ds)
WHERE ds BETWEEN '2024-02-25' AND '2024-03-02'
GROUP BY user_uuid

-- The score table as each saved model would fill it.
-- uses: model_scores, eligible_users
SELECT
    *,
    least(
        9, 10 * (rank() OVER by_score - 1) // greatest(1, count(*) OVER same_day - 1)
    ) AS prob_decile
FROM model_scores
JOIN (SELECT *, row_number() OVER () AS match_id FROM eligible_users) ON consumer_id = user_uuid
WHERE valid_day AND sends_30d > 0
WINDOW
    same_day AS (PARTITION BY model_age, ds),
    by_score AS (PARTITION BY model_age, ds ORDER BY positive_probability)

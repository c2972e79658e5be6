-- uses: daily_scoring_job, suppression_list
WITH rested AS (
    SELECT user_uuid, ds, positive_probability
    FROM model_scores
    WHERE model_age = 1
        AND ds = '2024-03-02'
        AND user_uuid IN (SELECT consumer_id FROM suppression_list WHERE reason = 'rested')
    QUALIFY row_number() OVER (
        PARTITION BY user_uuid, ds ORDER BY loaded_at DESC, positive_probability DESC
    ) = 1
), compared AS (
    SELECT
        rested.*,
        count(*) FILTER (mailed.positive_probability < rested.positive_probability) AS n_lower,
        count(*) AS n_mailed
    FROM rested
    JOIN daily_scoring_job AS mailed USING (ds)
    GROUP BY ALL
)
SELECT
    user_uuid,
    ds,
    positive_probability,
    least(9, 10 * n_lower // greatest(1, n_mailed - 1)) AS prob_decile,
    prob_decile >= 7 AS should_resume
FROM compared

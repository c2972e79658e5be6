-- uses: latest_scores
SELECT
    user_uuid,
    ds,
    prediction,
    positive_probability,
    least(
        9, 10 * (rank() OVER by_score - 1) // greatest(1, count(*) OVER (PARTITION BY ds) - 1)
    ) AS prob_decile
FROM latest_scores
WINDOW by_score AS (PARTITION BY ds ORDER BY positive_probability)

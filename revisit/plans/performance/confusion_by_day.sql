-- uses: labelled_scores
SELECT
    retrain_date,
    ds,
    (ds::DATE - retrain_date)::INTEGER AS age_days,
    count(*) FILTER (prediction = 1 AND label = 1) AS true_positives,
    count(*) FILTER (prediction = 1 AND label = 0) AS false_positives,
    count(*) FILTER (prediction = 0 AND label = 0) AS true_negatives,
    count(*) FILTER (prediction = 0 AND label = 1) AS false_negatives,
    avg(CASE WHEN margin > 40 THEN margin ELSE ln(1 + exp(margin)) END - label * margin)
        AS log_loss,
    avg((positive_probability - label) ** 2) AS brier_score
FROM labelled_scores
GROUP BY retrain_date, ds

-- uses: labelled_scores
WITH live AS (
    SELECT positive_probability, label FROM labelled_scores WHERE model_age = 1
)
SELECT
    permille::INTEGER AS threshold_permille,
    count(*) FILTER (label = 1) AS true_positives,
    count(*) FILTER (label = 0) AS false_positives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / (SELECT nullif(count(*), 0) FROM live WHERE label = 1) AS recall_rate,
    false_positives / (SELECT nullif(count(*), 0) FROM live WHERE label = 0) AS false_positive_rate
FROM range(1, 1000) AS thresholds(permille)
LEFT JOIN live ON positive_probability > permille / 1000
GROUP BY permille

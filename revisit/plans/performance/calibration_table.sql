-- uses: labelled_scores
SELECT
    least(19, floor(20 * positive_probability))::INTEGER AS probability_bin,
    count(*) AS n_rows,
    sum(label)::BIGINT AS n_positive,
    avg(positive_probability) AS mean_probability,
    n_positive / n_rows AS observed_rate
FROM labelled_scores
WHERE model_age = 1
GROUP BY probability_bin

-- Every row scored by every saved model. A model's age is 1 if it is live, 2 for its predecessor.
-- uses: input_rows
WITH models AS (
    SELECT *, row_number() OVER (ORDER BY retrain_date DESC) AS model_age FROM saved_models
)
SELECT
    * EXCLUDE (coefs, mins, maxs),
    list_transform(
        inputs,
        lambda x, i: coefs[i] * coalesce((x - mins[i]) / nullif(maxs[i] - mins[i], 0), 0.5)
    ) AS contributions,
    intercept + list_sum(contributions) AS margin,
    1 / (1 + exp(-margin)) AS positive_probability,
    (positive_probability > 0.5)::DOUBLE AS prediction
FROM (SELECT *, row_number() OVER () AS row_id FROM input_rows), models

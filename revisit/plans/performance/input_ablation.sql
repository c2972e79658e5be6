-- uses: labelled_scores, input_names
WITH parts AS (
    SELECT
        label,
        margin,
        generate_subscripts(inputs, 1) AS position,
        unnest(inputs) AS value,
        unnest(contributions) AS contribution
    FROM labelled_scores
    WHERE model_age = 1
), frozen_parts AS (
    SELECT *, margin - contribution + avg(contribution) OVER (PARTITION BY position) AS frozen
    FROM parts
)
SELECT
    feats,
    avg(value) AS mean_value,
    count(*) AS n_rows,
    count(*) FILTER ((frozen > 0) != (margin > 0)) AS n_prediction_changed,
    avg(
        (greatest(frozen, 0) + ln(1 + exp(-abs(frozen))) - label * frozen)
        - (greatest(margin, 0) + ln(1 + exp(-abs(margin))) - label * margin)
    ) AS loss_increase
FROM frozen_parts
JOIN input_names USING (position)
GROUP BY feats

-- uses: latest_scores
WITH parts AS (
    SELECT
        user_uuid,
        ds,
        generate_subscripts(inputs, 1) AS position,
        unnest(feats) AS name,
        unnest(inputs) AS input_value,
        unnest(contributions) AS contribution
    FROM latest_scores
)
SELECT
    user_uuid,
    ds,
    row_number() OVER by_size::INTEGER AS reason_rank,
    name AS feats,
    input_value,
    contribution
FROM parts
WHERE contribution != 0
WINDOW by_size AS (PARTITION BY user_uuid, ds ORDER BY abs(contribution) DESC, position)
QUALIFY reason_rank <= 3

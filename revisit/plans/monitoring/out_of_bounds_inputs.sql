-- uses: daily_values
WITH bounds AS (
    SELECT
        generate_subscripts(feats, 1) AS position,
        unnest(feats) AS name,
        unnest(mins) AS low,
        unnest(maxs) AS high
    FROM (FROM saved_models ORDER BY retrain_date DESC LIMIT 1)
), scaled_values AS (
    SELECT *, coalesce((value - low) / nullif(high - low, 0), 0.5) AS scaled
    FROM daily_values
    JOIN bounds USING (position)
)
SELECT
    ds,
    name AS feats,
    count(*) AS n_rows,
    count(*) FILTER (value < low) AS n_below,
    count(*) FILTER (value > high) AS n_above,
    min(scaled) AS min_scaled,
    max(scaled) AS max_scaled
FROM scaled_values
GROUP BY ds, name

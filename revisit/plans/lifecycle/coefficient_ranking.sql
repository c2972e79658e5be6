WITH weights AS (
    SELECT
        retrain_date,
        generate_subscripts(feats, 1) AS position,
        unnest(feats) AS name,
        unnest(coefs) AS coef
    FROM saved_models
)
SELECT
    retrain_date,
    name AS feats,
    coef,
    abs(coef) AS abs_coef,
    row_number() OVER (PARTITION BY retrain_date ORDER BY abs(coef) DESC, position)::INTEGER
        AS coef_rank,
    coef - lag(coef) OVER over_time AS coef_change,
    coalesce(sign(coef) * sign(lag(coef) OVER over_time) = -1, false) AS sign_flipped
FROM weights
WINDOW over_time AS (PARTITION BY name ORDER BY retrain_date)

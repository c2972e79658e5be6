WITH amounts AS (
    SELECT
        user_uuid, ds,
        nob_30d, total_nob_30d, total_gp_30d, push_nob_30d, predicted_cv, customer_savings_365d
    FROM user_features
)
SELECT
    user_uuid,
    ds,
    CASE
        WHEN isinf(COLUMNS(* EXCLUDE (user_uuid, ds))) THEN 0
        ELSE COLUMNS(* EXCLUDE (user_uuid, ds))
    END,
    len(list_filter([*COLUMNS(* EXCLUDE (user_uuid, ds))], lambda x: isinf(x)))::INTEGER
        AS n_replaced
FROM amounts

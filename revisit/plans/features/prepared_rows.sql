-- Every feature row cleaned, with the raw facts that later statements choose rows by.
WITH filled AS (
    SELECT
        coalesce(COLUMNS(['user_uuid', 'ds', 'nine_block_segment']), 'U'),
        CASE
            WHEN isfinite(COLUMNS(* EXCLUDE (user_uuid, ds, nine_block_segment, loaded_at)))
            THEN COLUMNS(* EXCLUDE (user_uuid, ds, nine_block_segment, loaded_at))
            ELSE 0
        END,
        loaded_at,
        user_uuid IS NOT NULL AS has_user,
        coalesce(length(ds) = 10 AND try_cast(ds AS DATE)::VARCHAR = ds, false) AS valid_day
    FROM user_features
)
SELECT
    *,
    coalesce(deal_views_7d / nullif(page_views_7d, 0), 0) AS page_view_ctr_7d,
    coalesce(bb_clicks_7d / nullif(deal_views_7d, 0), 0) AS deal_view_ctr_7d,
    coalesce(cart_chkout_7d / nullif(bb_clicks_7d, 0), 0) AS bbctr_7d,
    coalesce(deal_views_7d / nullif(search_page_views, 0), 0) AS search_dv_rate
FROM filled

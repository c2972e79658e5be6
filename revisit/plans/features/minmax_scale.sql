-- uses: input_rows, training_values
WITH ranges AS (
    SELECT position, min(value) AS low, max(value) AS high FROM training_values GROUP BY position
), bounds AS (
    SELECT list(low ORDER BY position) AS lows, list(high ORDER BY position) AS highs
    FROM ranges
    HAVING count(*) > 0
), scaled_rows AS (
    SELECT
        user_uuid,
        ds,
        list_transform(
            inputs, lambda x, i: coalesce((x - lows[i]) / nullif(highs[i] - lows[i], 0), 0.5)
        ) AS scaled
    FROM input_rows, bounds
)
SELECT
    user_uuid,
    ds,
    scaled[1] AS days_since_subscription,
    scaled[2] AS opens_30d,
    scaled[3] AS clicks_30d,
    scaled[4] AS unsubs_180d,
    scaled[5] AS purchases_30d,
    scaled[6] AS nob_30d,
    scaled[7] AS page_views,
    scaled[8] AS unique_deal_views,
    scaled[9] AS unique_buy_button_clks,
    scaled[10] AS unique_cart_chkout_views,
    scaled[11] AS total_nob_30d,
    scaled[12] AS total_gp_30d,
    scaled[13] AS total_purchases_30d,
    scaled[14] AS total_pds_purchased,
    scaled[15] AS total_ils_purchases_30d,
    scaled[16] AS push_nob_30d,
    scaled[17] AS visits_app_30d,
    scaled[18] AS visits_web_30d,
    scaled[19] AS visits_touch_30d,
    scaled[20] AS l2_fd_visits_30,
    scaled[21] AS l2_ttd_visits_30,
    scaled[22] AS l2_retail_visits_30,
    scaled[23] AS l2_hbw_visits_30,
    scaled[24] AS l2_ha_visits_30,
    scaled[25] AS l2_goods_visits,
    scaled[26] AS l2_travel_visits_30,
    scaled[27] AS predicted_cv,
    scaled[28] AS customer_savings_365d,
    scaled[29] AS days_since_last_purchase_web,
    scaled[30] AS days_since_last_purchase_app,
    scaled[31] AS page_views_7d,
    scaled[32] AS deal_views_7d,
    scaled[33] AS bb_clicks_7d,
    scaled[34] AS cart_chkout_7d,
    scaled[35] AS search_page_views,
    scaled[36] AS page_views_1d,
    scaled[37] AS deal_views_1d,
    scaled[38] AS bb_clicks_1d,
    scaled[39] AS cart_chkout_1d,
    scaled[40] AS page_view_ctr_7d,
    scaled[41] AS deal_view_ctr_7d
FROM scaled_rows

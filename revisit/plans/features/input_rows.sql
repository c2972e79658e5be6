-- Prepared rows with the model's 41 inputs as one list.
-- uses: prepared_rows
SELECT
    *,
    [
        days_since_subscription, opens_30d, clicks_30d, unsubs_180d, purchases_30d, nob_30d,
        page_views, unique_deal_views, unique_buy_button_clks, unique_cart_chkout_views,
        total_nob_30d, total_gp_30d, total_purchases_30d, total_pds_purchased,
        total_ils_purchases_30d, push_nob_30d, visits_app_30d, visits_web_30d, visits_touch_30d,
        l2_fd_visits_30, l2_ttd_visits_30, l2_retail_visits_30, l2_hbw_visits_30,
        l2_ha_visits_30, l2_goods_visits, l2_travel_visits_30, predicted_cv,
        customer_savings_365d, days_since_last_purchase_web, days_since_last_purchase_app,
        page_views_7d, deal_views_7d, bb_clicks_7d, cart_chkout_7d, search_page_views,
        page_views_1d, deal_views_1d, bb_clicks_1d, cart_chkout_1d, page_view_ctr_7d,
        deal_view_ctr_7d
    ]::DOUBLE[] AS inputs
FROM prepared_rows

"""Feature table columns and their roles in the model."""

USER = "user_uuid"
DAY = "ds"
SEGMENT = "nine_block_segment"
LABEL = "label"
PROBABILITY = "positive_probability"
DECILE = "prob_decile"

# Number of published rows that a scored row represents; see ``operators.eligibility``.
COPIES = "copies"

# Placeholder for missing string values.
UNKNOWN = "U"

# Sentinel id shared by all unidentified subscribers.
UNIDENTIFIED_USER = "00000000-0000-0000-0000-000000000000"

# Raw numeric feature columns, in model input order.
MEASURES = (
    "days_since_subscription",
    "opens_30d",
    "clicks_30d",
    "unsubs_180d",
    "purchases_30d",
    "nob_30d",
    "page_views",
    "unique_deal_views",
    "unique_buy_button_clks",
    "unique_cart_chkout_views",
    "total_nob_30d",
    "total_gp_30d",
    "total_purchases_30d",
    "total_pds_purchased",
    "total_ils_purchases_30d",
    "push_nob_30d",
    "visits_app_30d",
    "visits_web_30d",
    "visits_touch_30d",
    "l2_fd_visits_30",
    "l2_ttd_visits_30",
    "l2_retail_visits_30",
    "l2_hbw_visits_30",
    "l2_ha_visits_30",
    "l2_goods_visits",
    "l2_travel_visits_30",
    "predicted_cv",
    "customer_savings_365d",
    "days_since_last_purchase_web",
    "days_since_last_purchase_app",
    "page_views_7d",
    "deal_views_7d",
    "bb_clicks_7d",
    "cart_chkout_7d",
    "search_page_views",
    "page_views_1d",
    "deal_views_1d",
    "bb_clicks_1d",
    "cart_chkout_1d",
)

# Monetary measures; all others are counts.
AMOUNTS = (
    "nob_30d",
    "total_nob_30d",
    "total_gp_30d",
    "push_nob_30d",
    "predicted_cv",
    "customer_savings_365d",
)

# User activity in the seven days after ``ds``. The training label is derived from page views.
OUTCOME = "next_7d_page_views"
OUTCOMES = (OUTCOME, "next_7d_opens")

# Funnel ratios as (numerator, denominator).
RATIOS = {
    "page_view_ctr_7d": ("deal_views_7d", "page_views_7d"),
    "deal_view_ctr_7d": ("bb_clicks_7d", "deal_views_7d"),
    "bbctr_7d": ("cart_chkout_7d", "bb_clicks_7d"),
    "search_dv_rate": ("deal_views_7d", "search_page_views"),
}

# The model's 41 input features.
MODEL_INPUTS = (*MEASURES, "page_view_ctr_7d", "deal_view_ctr_7d")

# Maps legacy names with a leading digit, found in older tables and models, to current names.
LEGACY_COLUMN_NAMES = {
    "9block_segment": "nine_block_segment",
    "30d_visits_app": "visits_app_30d",
    "30d_visits_web": "visits_web_30d",
    "30d_visits_touch": "visits_touch_30d",
    "365d_customer_savings": "customer_savings_365d",
}

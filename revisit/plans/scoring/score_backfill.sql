-- uses: ranked_scores
SELECT
    user_uuid, nine_block_segment, total_purchases_30d, total_gp_30d, next_7d_page_views,
    prediction, positive_probability, prob_decile, ds
FROM ranked_scores
WHERE model_age = 1

-- uses: prepared_rows
WITH totals AS (
    SELECT
        ds,
        nine_block_segment,
        count(*) AS n_rows,
        sum(COLUMNS([
            'page_views_7d', 'deal_views_7d', 'bb_clicks_7d', 'cart_chkout_7d', 'search_page_views'
        ]))::BIGINT
    FROM prepared_rows
    WHERE valid_day
    GROUP BY ds, nine_block_segment
)
SELECT
    *,
    coalesce(deal_views_7d / nullif(page_views_7d, 0), 0) AS page_view_ctr_7d,
    coalesce(bb_clicks_7d / nullif(deal_views_7d, 0), 0) AS deal_view_ctr_7d,
    coalesce(cart_chkout_7d / nullif(bb_clicks_7d, 0), 0) AS bbctr_7d,
    coalesce(deal_views_7d / nullif(search_page_views, 0), 0) AS search_dv_rate
FROM totals

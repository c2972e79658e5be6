-- uses: score_backfill
SELECT
    ds,
    nine_block_segment,
    prob_decile,
    count(*) AS n_rows,
    sum(total_purchases_30d)::BIGINT AS purchases,
    sum(total_gp_30d) AS gross_profit,
    avg(positive_probability) AS mean_probability,
    count(*) / sum(count(*)) OVER (PARTITION BY ds, nine_block_segment) AS segment_share
FROM score_backfill
GROUP BY ds, nine_block_segment, prob_decile

-- uses: ranked_scores
SELECT
    prob_decile,
    ceil(sends_30d * 7 / 30)::BIGINT AS weekly_sends,
    count(*) AS n_rows,
    avg((next_7d_page_views > 0)::INTEGER) AS return_rate,
    avg((next_7d_opens > 0)::INTEGER) AS open_rate,
    avg((unsubs_180d > 0)::INTEGER) AS prior_opt_out_rate
FROM ranked_scores
WHERE model_age = 1 AND ds <= '2024-02-24' AND next_7d_page_views BETWEEN 0 AND 999
GROUP BY ALL

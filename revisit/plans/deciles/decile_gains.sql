-- uses: score_backfill
WITH counted AS (
    SELECT prob_decile, count(*) AS n_rows, count(*) FILTER (next_7d_page_views > 0) AS n_positive
    FROM score_backfill
    WHERE ds <= '2024-02-24' AND next_7d_page_views BETWEEN 0 AND 999
    GROUP BY prob_decile
)
SELECT
    *,
    n_positive / n_rows AS response_rate,
    response_rate * sum(n_rows) OVER () / nullif(sum(n_positive) OVER (), 0) AS lift,
    sum(n_positive) OVER (ORDER BY prob_decile DESC) / nullif(sum(n_positive) OVER (), 0)
        AS cumulative_gain
FROM counted

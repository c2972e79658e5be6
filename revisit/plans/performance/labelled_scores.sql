-- Every model's scores for the rows whose outcome is complete and plausible.
-- uses: model_scores
SELECT *, (next_7d_page_views > 0)::INTEGER AS label
FROM model_scores
WHERE valid_day AND ds <= '2024-02-24' AND next_7d_page_views BETWEEN 0 AND 999

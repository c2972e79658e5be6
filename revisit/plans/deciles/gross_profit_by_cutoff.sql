-- uses: score_backfill
SELECT
    ds,
    cutoff::INTEGER AS cutoff,
    count(*) FILTER (prob_decile >= cutoff) AS n_kept,
    coalesce(sum(total_purchases_30d) FILTER (prob_decile >= cutoff), 0)::BIGINT AS purchases_kept,
    coalesce(sum(total_gp_30d) FILTER (prob_decile >= cutoff), 0) AS profit_kept,
    n_kept / count(*) AS audience_share,
    CASE WHEN abs(sum(total_gp_30d)) > 1e-6 THEN profit_kept / sum(total_gp_30d) END AS profit_share
FROM score_backfill, range(10) AS cutoffs(cutoff)
GROUP BY ds, cutoffs.cutoff

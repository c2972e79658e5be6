-- Each user's greatest decile on each day with a score.
-- uses: score_backfill
SELECT user_uuid, ds::DATE AS day, max(prob_decile) AS decile FROM score_backfill GROUP BY ALL

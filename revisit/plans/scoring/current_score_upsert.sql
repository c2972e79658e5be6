-- uses: score_backfill
SELECT user_uuid, ds, positive_probability, prediction, prob_decile
FROM score_backfill
QUALIFY row_number() OVER (PARTITION BY user_uuid ORDER BY ds DESC, positive_probability DESC) = 1

-- The current, active account records of the mailed brand.
SELECT uuid AS consumer_id, true_user_key
FROM dim_user
WHERE status = 'active' AND current_ind = 1 AND user_brand_affiliation = 'test' AND uuid IS NOT NULL

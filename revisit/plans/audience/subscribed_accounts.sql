-- One row per active account record and open subscription of its person.
-- uses: active_accounts
SELECT account.*
FROM active_accounts AS account
JOIN dim_subscriber_history AS subscription ON subscription.user_key = account.true_user_key
WHERE subscription.status = 'active' AND subscription.valid_date_end_key = 99991231

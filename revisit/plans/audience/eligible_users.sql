-- uses: subscribed_accounts
SELECT *
FROM subscribed_accounts AS account
WHERE NOT EXISTS (
    FROM dim_rested_sub_history AS rest
    WHERE rest.user_key = account.true_user_key
        AND rest.rested_ind = 1
        AND rest.valid_date_end = '9999-12-31'
)

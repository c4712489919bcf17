-- needs: judged_rows
SELECT referral_details_id, referral_id, referral_at,
    timezone(timezone_transaction, timezone('UTC', transaction_at_utc)) AS transaction_at,
    is_business_logic_valid AS reported_valid,
    (rule = 'V2' OR has_reward AND is_successful AND is_paid AND is_new AND membership_valid AND is_not_deleted
        AND transaction_at_utc > referral_at_utc
        AND strftime(timezone(timezone_homeclub, timezone('UTC', transaction_at_utc)), '%Y-%m') = referral_month
    ) IS TRUE AS instant_valid,
    instant_valid <> reported_valid AS verdict_changed
FROM judged_rows

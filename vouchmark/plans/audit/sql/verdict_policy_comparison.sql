-- needs: judged_rows
WITH verdicts AS (
    SELECT is_business_logic_valid AS reported, num_reward_days,
        unnest(['current', 'require_grant', 'any_month', 'any_payment_type', 'any_referrer']) AS policy,
        rule = 'V2' OR has_reward AND is_successful AND is_paid AND transaction_after_referral AND unnest([
            is_new AND same_month AND membership_valid AND is_not_deleted,
            is_new AND same_month AND membership_valid AND is_not_deleted AND is_reward_granted,
            is_new AND membership_valid AND is_not_deleted,
            same_month AND membership_valid AND is_not_deleted,
            is_new AND same_month
        ]) AS passes
    FROM judged_rows
)
SELECT policy, count(*) FILTER (passes) AS valid_rows, count(*) FILTER (passes AND NOT reported) AS newly_valid,
    count(*) FILTER (reported AND NOT passes) AS newly_invalid,
    coalesce(sum(num_reward_days) FILTER (passes), 0) AS valid_reward_days
FROM verdicts
GROUP BY policy

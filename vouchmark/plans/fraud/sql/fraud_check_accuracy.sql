-- needs: judged_rows, referral_bursts, self_referrals, reused_transactions, shared_referee_phones, referral_cycles
WITH hits AS (
    SELECT referral_id, 'invalid' AS hit FROM judged_rows WHERE NOT is_business_logic_valid
    UNION SELECT referral_id, 'burst' FROM referral_bursts
    UNION SELECT referral_id, 'self' FROM self_referrals
    UNION SELECT referral_id, 'reused_payment' FROM user_referrals JOIN reused_transactions USING (transaction_id)
    UNION SELECT referral_id, 'shared_phone' FROM user_referrals JOIN shared_referee_phones USING (referee_phone)
    UNION SELECT referral_id, 'circle' FROM user_referrals
        JOIN referral_cycles a ON a.person_id = referrer_id JOIN referral_cycles b ON b.person_id = referee_id
        WHERE a.circle_id = b.circle_id AND referrer_id <> referee_id
), cases AS (
    SELECT label, coalesce(found, []) AS found
    FROM (SELECT DISTINCT referral_id FROM user_referrals)
    LEFT JOIN (SELECT referral_id, list(hit) AS found FROM hits GROUP BY ALL) USING (referral_id)
    LEFT JOIN (
        SELECT referral_id, arg_max(is_fraud, id) AS label FROM referral_reviews WHERE is_fraud IS NOT NULL GROUP BY ALL
    ) USING (referral_id)
), marked AS (
    SELECT *, CASE check_name WHEN 'any' THEN len(found) > 0 ELSE list_contains(found, check_name) END AS flag
    FROM unnest(['invalid', 'burst', 'self', 'reused_payment', 'shared_phone', 'circle', 'any']) checks(check_name)
    LEFT JOIN cases ON true
)
SELECT check_name, count(*) FILTER (flag) AS flagged, count(*) FILTER (flag AND label) AS caught,
    count(*) FILTER (flag AND NOT label) AS false_alarms, count(*) FILTER (label AND NOT flag) AS missed,
    count(*) FILTER (flag AND label AND len(found) = 1) AS caught_alone,
    caught / nullif(caught + false_alarms, 0) AS "precision", caught / nullif(caught + missed, 0) AS recall
FROM marked
GROUP BY check_name

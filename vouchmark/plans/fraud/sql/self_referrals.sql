SELECT DISTINCT referral_id, referrer_id, (referee_id = referrer_id) IS TRUE AS same_id,
    EXISTS (SELECT 1 FROM user_logs WHERE user_id = referrer_id AND phone_number = referee_phone) AS same_phone,
    EXISTS (
        SELECT 1 FROM user_logs
        WHERE user_id = referrer_id
            AND nullif(trim(regexp_replace(lower(name), ' +', ' ', 'g'), ' '), '')
                = nullif(trim(regexp_replace(lower(referee_name), ' +', ' ', 'g'), ' '), '')
    ) AS same_name
FROM user_referrals
WHERE same_id OR same_phone OR same_name

WITH RECURSIVE ties AS (
    SELECT referrer_id, 'payment ' || transaction_id AS tie FROM user_referrals
    UNION SELECT referrer_id, 'phone ' || referee_phone FROM user_referrals
), linked AS (
    SELECT DISTINCT a.referrer_id AS one, b.referrer_id AS other
    FROM ties a JOIN ties b USING (tie)
    WHERE a.referrer_id <> b.referrer_id
), reached (origin, referrer_id) AS (
    SELECT one, one FROM linked GROUP BY one HAVING one < min(other)
    UNION
    SELECT origin, other FROM reached JOIN linked ON one = referrer_id
), members AS (
    SELECT referrer_id, min(origin) AS ring_id FROM reached GROUP BY referrer_id
)
SELECT referrer_id, ring_id, count(*) OVER ring AS ring_size,
    (sum(count(DISTINCT referral_id)) OVER ring)::BIGINT AS ring_referrals
FROM members JOIN user_referrals USING (referrer_id)
GROUP BY referrer_id, ring_id
WINDOW ring AS (PARTITION BY ring_id)

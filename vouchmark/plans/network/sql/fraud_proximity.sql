WITH RECURSIVE linked (one, other) AS (
    SELECT referrer_id, referee_id FROM user_referrals UNION SELECT referee_id, referrer_id FROM user_referrals
), walks (person_id, steps, seed) AS (
    SELECT referrer_id, 0, referrer_id
    FROM user_referrals
    WHERE referral_id IN (SELECT referral_id FROM referral_reviews GROUP BY referral_id HAVING arg_max(is_fraud, id))
    UNION
    SELECT other, steps + 1, min(seed) FROM walks JOIN linked ON one = person_id WHERE steps < 3 GROUP BY other, steps
)
SELECT person_id, min(steps) AS hops, first(seed ORDER BY steps, seed) AS nearest_seed_id
FROM walks
WHERE person_id IS NOT NULL
GROUP BY person_id

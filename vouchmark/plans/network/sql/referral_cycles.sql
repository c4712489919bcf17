WITH RECURSIVE arrows AS (
    SELECT DISTINCT referral_id, referrer_id, referee_id FROM user_referrals WHERE referrer_id <> referee_id
), paths (origin, target) AS (
    SELECT referrer_id, referee_id FROM arrows
    UNION
    SELECT origin, referee_id FROM paths JOIN arrows ON referrer_id = target
), members AS (
    SELECT there.origin AS person_id, min(there.target) AS circle_id, count(*) AS circle_size
    FROM paths there JOIN paths back ON back.origin = there.target AND back.target = there.origin
    GROUP BY there.origin
), inside AS (
    SELECT a.circle_id, count(*) AS inner_referrals
    FROM arrows JOIN members a ON a.person_id = referrer_id JOIN members b ON b.person_id = referee_id
    WHERE a.circle_id = b.circle_id
    GROUP BY a.circle_id
)
SELECT * FROM members JOIN inside USING (circle_id)

WITH names AS (
    SELECT referrer_id, nullif(trim(regexp_replace(lower(referee_name), ' +', ' ', 'g'), ' '), '') AS name,
        count(DISTINCT referral_id) AS referrals
    FROM user_referrals
    GROUP BY ALL
), places AS (
    SELECT *, unnest(range(length(name) + 1)) AS kept FROM names
), patterns AS (
    SELECT referrer_id, name, referrals, left(name, kept) AS head, substr(name, kept + 1) AS tail FROM places
    UNION ALL
    SELECT referrer_id, name, referrals, left(name, kept), substr(name, kept + 2) FROM places WHERE kept < length(name)
)
SELECT referrer_id, a.name, a.referrals, count(DISTINCT b.name) AS similar_names, min(b.name) AS first_similar
FROM patterns a JOIN patterns b USING (referrer_id, head, tail)
WHERE a.name <> b.name
GROUP BY ALL

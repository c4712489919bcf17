-- needs: referral_versions
WITH kept AS (
    SELECT * FROM referral_versions
    WHERE updated_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY referral_id, updated_at ORDER BY export_date IS NULL, row_no DESC) = 1
), starts AS (
    SELECT * FROM kept
    WINDOW versions AS (PARTITION BY referral_id ORDER BY updated_at)
    QUALIFY row_number() OVER versions = 1
        OR user_referral_status_id IS DISTINCT FROM lag(user_referral_status_id) OVER versions
        OR referral_reward_id IS DISTINCT FROM lag(referral_reward_id) OVER versions
)
SELECT referral_id, row_number() OVER periods AS period_no, user_referral_status_id, referral_reward_id,
    updated_at AS valid_from, lead(updated_at) OVER periods AS valid_to
FROM starts
WINDOW periods AS (PARTITION BY referral_id ORDER BY updated_at)

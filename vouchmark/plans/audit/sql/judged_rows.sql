-- needs: distinct_referrals, member_snapshot, lead_snapshot, reward_log_state, clean_payments
WITH joined AS (
    SELECT 100 + row_number() OVER (ORDER BY r.row_no, r.referral_id, p.row_no) AS referral_details_id,
        r.* EXCLUDE (referral_at, updated_at), r.referral_at AS referral_at_utc, r.updated_at AS updated_at_utc,
        s.description AS referral_status, w.reward_value,
        TRY_CAST(regexp_extract(w.reward_value, '[0-9]+') AS DOUBLE) AS num_reward_days,
        m.name AS referrer_name, m.phone_number AS referrer_phone_number, m.homeclub AS referrer_homeclub,
        m.membership_expired_date, coalesce(m.is_deleted, false) AS is_deleted,
        coalesce(m.timezone_homeclub, 'Asia/Jakarta') AS timezone_homeclub,
        p.row_no IS NOT NULL AS payment_found, p.transaction_status, p.transaction_location, p.transaction_type,
        p.transaction_at_utc, p.transaction_at_local,
        coalesce(p.timezone_transaction, 'Asia/Jakarta') AS timezone_transaction,
        g.created_at AS last_log_at_utc, coalesce(g.is_reward_granted, false) AS is_reward_granted,
        l.source_category AS lead_category,
        coalesce(CASE r.referral_source
            WHEN 'User Sign Up' THEN 'Online' WHEN 'Draft Transaction' THEN 'Offline' WHEN 'Lead' THEN l.source_category
        END, 'Unknown') AS referral_source_category
    FROM distinct_referrals r
    LEFT JOIN (SELECT DISTINCT * FROM user_referral_statuses) s ON s.id = r.user_referral_status_id
    LEFT JOIN (SELECT DISTINCT * FROM referral_rewards) w ON w.id = r.referral_reward_id
    LEFT JOIN member_snapshot m ON m.user_id = r.referrer_id
    LEFT JOIN clean_payments p ON p.transaction_id = r.transaction_id
    LEFT JOIN reward_log_state g ON g.user_referral_id = r.referral_id
    LEFT JOIN lead_snapshot l ON l.lead_id = r.referee_id
), shown AS (
    SELECT *,
        timezone(timezone_homeclub, timezone('UTC', referral_at_utc)) AS referral_at,
        timezone(timezone_homeclub, timezone('UTC', updated_at_utc)) AS updated_at,
        timezone(timezone_homeclub, timezone('UTC', last_log_at_utc)) AS reward_granted_at,
        timezone(timezone_transaction, timezone('UTC', transaction_at_local)) AS transaction_at
    FROM joined
), checked AS (
    SELECT *,
        strftime(referral_at, '%Y-%m') AS referral_month,
        (num_reward_days > 0) IS TRUE AS has_reward,
        (referral_status = 'Berhasil') IS TRUE AS is_successful,
        (referral_status IN ('Menunggu', 'Tidak Berhasil')) IS TRUE AS is_pending_or_failed,
        transaction_id IS NOT NULL AS has_transaction,
        (transaction_status = 'Paid') IS TRUE AS is_paid,
        (transaction_type = 'New') IS TRUE AS is_new,
        NOT is_deleted AS is_not_deleted,
        (membership_expired_date > referral_at) IS TRUE AS membership_valid,
        (transaction_at > referral_at) IS TRUE AS transaction_after_referral,
        (date_trunc('month', transaction_at) = date_trunc('month', referral_at)) IS TRUE AS same_month,
        (transaction_at < referral_at) IS TRUE AS transaction_before_referral
    FROM shown
), tested AS (
    SELECT *, list_filter([
        CASE WHEN has_reward AND is_successful AND has_transaction AND is_paid AND is_new
            AND transaction_after_referral AND same_month AND membership_valid AND is_not_deleted THEN 'V1' END,
        CASE WHEN is_pending_or_failed AND NOT has_reward THEN 'V2' END,
        CASE WHEN has_reward AND NOT is_successful THEN 'I1' END,
        CASE WHEN has_reward AND NOT has_transaction THEN 'I2' END,
        CASE WHEN NOT has_reward AND has_transaction AND is_paid AND transaction_after_referral THEN 'I3' END,
        CASE WHEN is_successful AND NOT has_reward THEN 'I4' END,
        CASE WHEN has_transaction AND transaction_before_referral THEN 'I5' END
    ], lambda name: name IS NOT NULL) AS fitting
    FROM checked
)
SELECT *, coalesce(fitting[1], 'D') AS rule, (fitting[1] IN ('V1', 'V2')) IS TRUE AS is_business_logic_valid
FROM tested

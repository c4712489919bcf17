-- needs: member_snapshot
SELECT user_id AS referrer_id, name AS referrer_name, phone_number AS referrer_phone_number,
    homeclub AS referrer_homeclub, timezone_homeclub, membership_expired_date, is_deleted
FROM member_snapshot

-- needs: referrer_scorecard, member_snapshot
SELECT referrer_homeclub,
    row_number() OVER (PARTITION BY referrer_homeclub ORDER BY invalid_reward_days DESC, invalid DESC,
        referrer_id)::INTEGER
        AS place,
    referrer_id, name AS referrer_name, invalid, invalid_reward_days,
    invalid_reward_days / sum(invalid_reward_days) OVER (PARTITION BY referrer_homeclub) AS club_share
FROM referrer_scorecard JOIN member_snapshot ON user_id = referrer_id
WHERE referrer_homeclub IS NOT NULL AND invalid_reward_days > 0
QUALIFY place <= 10

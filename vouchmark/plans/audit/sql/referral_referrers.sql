-- needs: referrer_directory
SELECT * FROM (SELECT DISTINCT referral_id, referrer_id FROM user_referrals)
    LEFT JOIN referrer_directory USING (referrer_id)

-- needs: distinct_referrals
SELECT * FROM distinct_referrals

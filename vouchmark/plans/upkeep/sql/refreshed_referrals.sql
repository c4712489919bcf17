-- rerun: judged_referrals with user_referrals = winning_referrals

-- rerun: unnumbered_report with user_referrals = winning_referrals

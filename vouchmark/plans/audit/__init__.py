"""The referral audit: clean the source tables, join them to the referrals and assign each referral a verdict."""

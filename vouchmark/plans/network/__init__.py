"""Graph analytics jobs on the referral network."""

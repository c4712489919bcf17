-- needs: referral_rule_trace
SELECT * EXCLUDE (referral_details_id, rule, is_business_logic_valid) FROM referral_rule_trace

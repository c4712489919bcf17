-- needs: judged_rows
SELECT referral_id, rule, is_business_logic_valid FROM judged_rows

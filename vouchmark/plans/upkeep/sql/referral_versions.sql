-- needs: parsed_referrals, parsed_updates
SELECT * FROM parsed_referrals UNION ALL BY NAME SELECT * FROM parsed_updates

-- needs: unnumbered_report
SELECT * EXCLUDE (referrer_name, referrer_phone_number, referee_name, referee_phone) FROM unnumbered_report

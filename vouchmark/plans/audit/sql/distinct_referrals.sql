-- needs: parsed_referrals
SELECT * REPLACE (
    array_to_string(list_transform(
        regexp_extract_all(referee_name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+|^$'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS referee_name)
FROM parsed_referrals

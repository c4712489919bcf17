-- needs: parsed_members
SELECT * REPLACE (
    array_to_string(list_transform(
        regexp_extract_all(name, '[\p{Lu}\p{Ll}\p{Lt}]+|[^\p{Lu}\p{Ll}\p{Lt}]+|^$'),
        lambda run: upper(run[1]) || lower(run[2:])), '') AS name,
    coalesce(timezone(timezone_homeclub, timezone('UTC', membership_expired_date)), membership_expired_date)
        AS membership_expired_date)
FROM parsed_members

-- needs: column_profiles
SELECT * EXCLUDE (distinct_count) FROM column_profiles

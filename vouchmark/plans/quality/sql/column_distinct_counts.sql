-- needs: column_profiles
SELECT * EXCLUDE (null_count) FROM column_profiles

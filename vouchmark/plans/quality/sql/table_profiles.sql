-- needs: column_profiles
SELECT * FROM column_profiles

-- uses: kept_rows, newest_fetch, named, blanked, filled, cleaned
SELECT * EXCLUDE (snapshot_date) FROM cleaned WHERE season IN (2023, 2024, 2025)

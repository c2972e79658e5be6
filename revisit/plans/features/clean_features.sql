-- uses: prepared_rows
SELECT * EXCLUDE (sends_30d, loaded_at, has_user, valid_day) FROM prepared_rows

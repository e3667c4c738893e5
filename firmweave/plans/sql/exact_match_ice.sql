SELECT * EXCLUDE (stage) FROM equal_key_rows WHERE stage = 'ice'

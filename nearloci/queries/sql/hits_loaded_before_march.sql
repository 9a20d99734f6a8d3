SELECT * FROM raw_hits WHERE loaded_at < TIMESTAMPTZ '2024-03-01 00:00:00+00'

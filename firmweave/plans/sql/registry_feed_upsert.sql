SELECT * EXCLUDE (from_feed) FROM stream_registry_feed

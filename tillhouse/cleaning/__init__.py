"""Clean raw records for staging: deduplicate to the latest version per key, then validate and normalize it."""

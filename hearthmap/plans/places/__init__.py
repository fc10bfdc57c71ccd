"""Jobs on the places table: migration, deduplication, data quality, chains and categories."""

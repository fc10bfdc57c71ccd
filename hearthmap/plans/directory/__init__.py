"""Business directory jobs: ingestion, request handling, coverage and change history."""

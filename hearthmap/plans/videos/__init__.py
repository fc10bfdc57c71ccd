"""Video jobs: search and pagination, map pins, and learning to rank."""

"""Jobs that relate homes for sale to nearby places."""

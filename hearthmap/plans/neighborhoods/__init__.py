"""Jobs that describe and compare neighborhoods."""

"""Home listing jobs: loading, refreshing, geocoding, price analysis and valuation."""
